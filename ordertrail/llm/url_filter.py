"""Filter URLs by explicit rules, falling back to a learned tree of path templates.

Each host has its own tree, built one path segment at a time:

1. Variable segments are generalised: identifiers and numbers are replaced by pattern, and any
   segment shared by fewer than `min_urls` of its parent's URLs becomes the wildcard `*`.
2. A branch whose labels do not differ significantly from those of its siblings is merged into the
   wildcard, along with its subtree.
3. A node's *purity* is its fraction of unwanted pages, smoothed towards the purity of its parent. A
   host's parent is the whole crawl.

Every step is an aggregation or a join on a node, so the job tolerates arbitrary skew across hosts.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from ordertrail.llm.corpus import materialize_and_clean_shuffles
from ordertrail.operators.frames import union_by_name

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNT_COLUMNS = ("urls", "labelled", "unwanted")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix `path`."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Settings for splitting branches, smoothing purity and blocking templates."""

    min_urls: int = 5
    min_z_score: float = 2.58
    prior_labels: float = 4.0
    block_purity: float = 0.6
    # Segments beyond this depth are collapsed into a single `**` wildcard.
    max_depth: int = 6


def classify_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each row.

    `is_unwanted` is the page's label, or null if unlabelled. The host follows the first `://`, with
    ASCII letters lowercased, and the path ends before `?` or `#`. A URL that is null or has no `://`
    gets an empty host and path and is classified as usual. The longest matching rule applies, with
    ties broken by list order. Duplicate rows are counted and preserved. If there are no labels,
    only rules can block a URL.
    """
    host, path = (
        regexp_extract(
            coalesce(pages["url"], lit("")), _HOST_AND_PATH_PATTERN, group_index
        )
        for group_index in (1, 2)
    )
    urls = materialize_and_clean_shuffles(
        pages.select(
            pages["page_id"],
            translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
            path.alias("path"),
            _normalize_path_segments(path, settings.max_depth).alias("shape"),
            is_unwanted.cast("boolean").alias("label"),
        )
    )
    with_templates = urls.join(
        materialize_and_clean_shuffles(_build_templates(urls, settings)),
        ["host", "shape"],
    )
    with_rules = with_templates.withColumn("fit", _match_best_rule(rules))
    learned_verdict = when(col("purity") >= settings.block_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("fit.verdict", learned_verdict).alias("verdict")
    return with_rules.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _normalize_path_segments(path: Column, max_depth: int) -> Column:
    """Split a path into non-empty segments, replacing identifiers and numbers with placeholders."""
    normalized = regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = array_remove(split(normalized, "/"), "")
    truncated = array_append(F.slice(segments, 1, max_depth), "**")
    return when(size(segments) > max_depth, truncated).otherwise(segments)


def _build_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template` and `purity` of the terminal node for each `host` and `shape`."""
    shapes = materialize_and_clean_shuffles(
        urls.groupBy("host", "shape").agg(
            count("*").alias("urls"),
            count("label").alias("labelled"),
            count_if("label").alias("unwanted"),
        )
    )
    global_purity = zeroifnull(try_divide(F.sum("unwanted"), F.sum("labelled")))
    size_aggs = map(zeroifnull, [F.sum("labelled"), F.max(size("shape"))])
    purity, num_labelled, tree_depth = shapes.agg(global_purity, *size_aggs).first()

    root_columns = {
        "template": lit(""),
        "purity": lit(purity),
        "node_labelled": lit(num_labelled),
    }
    roots = shapes.withColumns(root_columns)
    levels = [_with_node_statistics(roots, settings)]
    for depth in range(tree_depth):
        remaining = levels[-1].filter(size("shape") > depth)
        children = _extend_templates(
            remaining.withColumn("segment", col("shape")[depth]), settings
        )
        levels.append(_with_node_statistics(children.select(roots.columns), settings))
    terminal_nodes = union_by_name(
        level.filter(size("shape") == depth) for depth, level in enumerate(levels)
    )
    template = coalesce(nullif("template", lit("")), lit("/")).alias("template")
    return terminal_nodes.select("host", "shape", template, "purity")


def _sums(prefix: str) -> list[Column]:
    return [F.sum(name).alias(f"{prefix}_{name}") for name in _COUNT_COLUMNS]


def _with_node_statistics(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add node counts to each shape and replace the parent's `purity` with the node's own."""
    node_counts = shapes.groupBy("host", "template").agg(*_sums("node"))
    prior = settings.prior_labels
    smoothed = (col("node_unwanted") + prior * col("purity")) / (
        col("node_labelled") + prior
    )
    # A node with all of its parent's labels adds no evidence, so avoid counting those labels twice.
    has_fewer_labels = col("node_labelled") < col("inherited")
    purity = when(has_fewer_labels, smoothed).otherwise(col("purity"))
    joined = shapes.withColumnRenamed("node_labelled", "inherited").join(
        node_counts, ["host", "template"]
    )
    return materialize_and_clean_shuffles(joined.withColumn("purity", purity))


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each `template` with the shape's next `segment` or with the wildcard."""
    branch_keys = ["host", "template", "segment"]
    n_branch = col("branch_labelled").cast("double")
    branch_unwanted = col("branch_unwanted")
    n_sibling = col("node_labelled") - n_branch
    sibling_unwanted = col("node_unwanted") - branch_unwanted
    # Squared statistic of a two-proportion z-test. Null if either group has no labels.
    total_unwanted = branch_unwanted + sibling_unwanted
    squared_z = try_divide(
        (n_branch + n_sibling)
        * (branch_unwanted * n_sibling - sibling_unwanted * n_branch) ** 2,
        n_branch * n_sibling * total_unwanted * (n_branch + n_sibling - total_unwanted),
    )
    should_split = (col("branch_urls") >= settings.min_urls) & (
        squared_z >= settings.min_z_score**2
    )
    template = concat_ws(
        "/", "template", when(should_split, col("segment")).otherwise("*")
    )
    branch_counts = shapes.groupBy(branch_keys).agg(*_sums("branch"))
    return shapes.join(branch_counts, branch_keys).withColumn("template", template)
