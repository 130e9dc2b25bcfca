"""Mix sources to target weights with hash-based sampling, using only built-in Spark functions.

Each source's target is a number of full passes plus a remainder, which is sampled from the
documents whose hash is below a threshold. The threshold is found by histogram refinement: word
counts are summed by source and hash prefix, and only the bucket where the running total reaches the
remainder is split on the next bits. Documents are never sorted. Every budget uses the same hash, so
the mixes are nested: a smaller budget's sample is always a subset of a larger one's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ordertrail.llm.corpus import materialize_and_clean_shuffles, document_text
from ordertrail.operators.frames import union_by_name
from ordertrail.operators.sequence import number_rows

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 60
_BUCKET_BITS = 10


def compute_document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words and `hash`, materialized for reuse.

    A null text has size 0 and a null source is treated as a separate source. Duplicate rows are all
    counted and share a hash, so each is sampled the same number of times.
    """
    size = (
        regexp_count(document_text(docs), lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    return materialize_and_clean_shuffles(
        docs.select(docs["doc_id"], docs["source"], size, _sampling_hash(docs, seed))
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = number_rows(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = get(lit(list(map(float, cycle))), (col("place") % len(cycle)).cast("int"))
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute `source_size`, `target`, full `passes` and `threshold` per `budget` and `source`.

    A budget is a multiple of the total corpus size, allocated according to `weights`. Each target
    is capped at `max_passes` times its source's size; the excess is redistributed by weight to the
    other sources, up to their caps. Sources without a positive weight get no allocation, and the
    highest weight is used if a source has several. The sampled word count differs from the target
    by at most half the combined size of one document and its duplicates.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    sources = materialize_and_clean_shuffles(
        _join_on_source(totals, max_weights, "left").withColumn("weight", weight)
    )
    targets = union_by_name(
        _allocate_targets(sources, budget, max_passes)
        for budget in set(map(float, budgets))
    )
    passes = zeroifnull(floor(try_divide("target", "source_size")))
    return _find_hash_thresholds(sizes, targets.withColumn("passes", passes))


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join `sizes` to the plan and add the number of `copies` of each row for each budget."""
    extra_copy = (col("hash") < col("threshold")).cast("long")
    return _join_on_source(sizes, plan).withColumn("copies", col("passes") + extra_copy)


def sample_mix(
    docs: DataFrame, plan: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Return the documents sampled for one budget, unchanged, with one row per copy."""
    hashed_docs = docs.select(
        docs["source"], _sampling_hash(docs, seed), struct("*").alias("row")
    )
    sampled_docs = count_copies(
        hashed_docs, plan.filter(col("budget") == budget)
    ).filter("copies > 0")
    return sampled_docs.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _sampling_hash(docs: DataFrame, seed: int) -> Column:
    full_hash = xxhash64(lit(seed), docs["doc_id"], document_text(docs))
    return shiftrightunsigned(full_hash, 64 - _HASH_BITS).alias("hash")


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Null-safe join on `source`. Spark broadcasts `sources` if its measured size allows."""
    join_condition = col("source").eqNullSafe(col("_source"))
    return df.join(
        sources.withColumnRenamed("source", "_source"), join_condition, how
    ).drop("_source")


def _allocate_targets(
    sources: DataFrame, budget: float, max_passes: float
) -> DataFrame:
    """Allocate the budget by raising the words per unit weight until no more sources are capped."""
    cap = col("source_size") * float(max_passes)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            target = least(cap, weight * rate).alias("target")
            return sources.select(
                lit(budget).alias("budget"), "source", "source_size", target
            )
        rate = next_rate


def _find_hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Refine each threshold until `settled`, tracking the words `wanted` from its next bucket."""
    remainder = col("target") - col("passes") * col("source_size")
    initial_state = {
        "threshold": lit(0).cast("long"),
        "wanted": remainder,
        "settled": remainder <= 0,
    }
    searches = materialize_and_clean_shuffles(targets.withColumns(initial_state))
    converged = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if searches.filter("NOT settled").isEmpty():
            break
        converged.append(searches.filter("settled"))
        searches = materialize_and_clean_shuffles(
            _refine_thresholds(
                sizes, searches.filter("NOT settled").drop("settled"), shift
            )
        )
    return materialize_and_clean_shuffles(
        union_by_name([*converged, searches]).select(*targets.columns, "threshold")
    )


def _refine_thresholds(sizes: DataFrame, searches: DataFrame, shift: int) -> DataFrame:
    """Split each search range into buckets of `2**shift` hashes and select the boundary bucket."""
    bucket = shiftright(col("hash") - col("threshold"), shift)
    docs_in_range = _join_on_source(sizes, searches).filter(
        bucket.between(0, 2**_BUCKET_BITS - 1)
    )
    histogram = docs_in_range.groupBy(*searches.columns, bucket.alias("bucket")).agg(
        F.sum("size").alias("words"), (F.min("hash") == F.max("hash")).alias("settled")
    )
    running_total = F.sum("words").over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    )
    buckets = histogram.withColumn(
        "wanted", col("wanted") - (running_total - col("words"))
    )
    boundary_buckets = buckets.filter("wanted > 0 AND wanted <= words")
    # A bucket with a single hash cannot be split. Include it if that gets closer to the target.
    include_bucket = (col("settled") & (2 * col("wanted") >= col("words"))).cast("long")
    threshold = col("threshold") + shiftleft(col("bucket") + include_bucket, shift)
    return boundary_buckets.withColumn("threshold", threshold).select(
        *searches.columns, "settled"
    )
