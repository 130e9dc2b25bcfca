"""Tests comparing mix targets with hand-computed values and thresholds with a sort by hash."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, when

from ordertrail.definitions import sql_definition
from ordertrail.llm import mixing
from ordertrail.llm.queries import source_mix, training_mix
from tests.comparison import assert_matches_sql, column, collect_as_dict, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df

pytestmark = pytest.mark.concurrent


def make_source_documents_df(spark, docs):
    return make_documents_df(spark, docs, ", source string")


def make_weights_df(spark, weights):
    return spark.createDataFrame(weights, "source string, weight int")


def assert_nearest_prefix(copy_count_rows: list[dict]) -> None:
    """Assert each source's lowest hashes get an extra copy, using the cutoff nearest its target."""
    groups = defaultdict(list)
    for row in sorted(copy_count_rows, key=lambda row: row["hash"]):
        groups[row["budget"], row["source"]].append(row)
    for group_rows in groups.values():
        copies, target = [row["copies"] for row in group_rows], group_rows[0]["target"]
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
        cumulative_size = group_rows[0]["passes"] * group_rows[0]["source_size"]
        size_by_cutoff = {None: cumulative_size} | {
            row["hash"]: (cumulative_size := cumulative_size + row["size"])
            for row in group_rows
        }
        sampled_size = sum(row["copies"] * row["size"] for row in group_rows)
        assert abs(sampled_size - target) == pytest.approx(
            min(abs(n - target) for n in size_by_cutoff.values())
        )


def test_sample_matches_sql_definition(spark, data):
    mix_df = source_mix(spark, data)
    assert_matches_sql(mix_df, data, sql_definition("source_targets"))
    normalized_error = F.abs(F.sum("taken") - F.max("target")) / F.max("size")
    assert (
        max(
            column(mix_df.groupBy("source").agg(normalized_error.alias("miss")), "miss")
        )
        <= 0.5
    )
    assert mix_df.filter("taken > 2 * size").isEmpty()
    assert collect_as_dict(mix_df, "doc_id", "taken") == collect_as_dict(
        source_mix(spark, data), "doc_id", "taken"
    )


def test_redistributes_excess_from_capped_sources_by_weight(spark):
    sizes = {"B": 10, "a": 100, "é": 35, None: 55}
    sizes_df = mixing.compute_document_sizes(
        make_source_documents_df(
            spark, [(1, "w " * n, name) for name, n in sizes.items()]
        )
    )
    # With a 300-word budget, B is capped at 20, then the null source at 110, so é hits its cap too.
    targets = collect_as_dict(training_mix(sizes_df), "source", "target")
    assert targets == pytest.approx({"B": 20, "a": 100, "é": 70, None: 110})


def test_samples_are_nested_across_budgets_and_match_sorted_cutoffs(spark):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"),
        repeat(lit("w "), (col("id") % 17).cast("int")).alias("text"),
        when(col("id") % 10 < 8, "hot")
        .when(col("id") % 10 == 8, "cold")
        .alias("source"),
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    budgets = [0, 0.1, 0.5, 1.3, 9]
    weights_df = make_weights_df(spark, [("hot", 2), ("cold", 1), (None, 1)])
    copy_count_rows = rows(
        mixing.count_copies(sizes_df, mixing.plan_mix(sizes_df, weights_df, budgets, 3))
    )
    assert_nearest_prefix(copy_count_rows)
    copies = {(row["doc_id"], row["budget"]): row["copies"] for row in copy_count_rows}
    for doc_id in range(20_000):
        doc_copies = [copies[doc_id, budget] for budget in budgets]
        assert (
            doc_copies == sorted(doc_copies)
            and doc_copies[0] == 0
            and doc_copies[-1] == 3
        )


def test_samples_edge_case_rows_unchanged(spark):
    sources = {1: "wordless", 2: "wordless", 4: "unweighted", 5: None, 6: None}
    docs_df = make_source_documents_df(
        spark, [(i, text, sources.get(i, "web")) for i, text in EDGE_CASE_DOCUMENTS]
    )
    weights_df = make_weights_df(
        spark, [("web", 1), ("web", None), (None, 5), ("wordless", 1), ("x", 9)]
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    plan = mixing.plan_mix(sizes_df, weights_df, [1.5], 2)
    copy_count_rows = rows(mixing.count_copies(sizes_df, plan))
    assert sorted(row["size"] for row in copy_count_rows) == sorted(
        len((text or "").encode().split()) for _, text in EDGE_CASE_DOCUMENTS
    )
    assert_nearest_prefix(copy_count_rows)
    assert {row["source"] for row in copy_count_rows if not row["copies"]} == {
        "wordless",
        "unweighted",
    }

    mix_df = mixing.sample_mix(docs_df, plan, 1.5)
    assert mix_df.dtypes == docs_df.dtypes
    expected_copies = Counter(
        row["doc_id"] for row in copy_count_rows for _ in range(row["copies"])
    )
    assert Counter(column(mix_df, "doc_id")) == expected_copies


def test_empty_input_returns_empty_mix(spark):
    sizes_df = mixing.compute_document_sizes(make_source_documents_df(spark, []))
    assert mixing.count_copies(sizes_df, training_mix(sizes_df)).isEmpty()
