"""Tests comparing tiled top-k search with brute-force scoring of every pair."""

import math
import random

import pytest

from ordertrail.definitions import sql_definition
from ordertrail.llm.queries import nearest_vectors
from ordertrail.llm.top_k import top_k
from tests.comparison import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import with_clashing_columns

pytestmark = pytest.mark.concurrent


def create_vectors_df(spark, vectors, element_type="long"):
    vectors_df = spark.createDataFrame(
        vectors, f"vec_id long, embedding array<{element_type}>"
    )
    return with_clashing_columns(vectors_df)


def brute_force_top_k(queries, candidates, k, exclude_self=True, zero=0):
    expected = []
    for query_id, query in queries:
        scores = [
            (sum(map(math.prod, zip(query, vector)), zero), vec_id)
            for vec_id, vector in candidates
            if not (exclude_self and vec_id == query_id)
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        expected += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        ]
    return expected


def test_sample_matches_sql_definition(spark, large_data):
    result_df = nearest_vectors(spark, large_data)
    assert_matches_sql(result_df, large_data, sql_definition("nearest_vectors"))


@pytest.mark.parametrize(
    ("shard_rows", "skip_own_id"), [(1, True), (40, False), (4096, True)]
)
def test_tie_breaking_is_independent_of_tiling(spark, shard_rows, skip_own_id):
    rng = random.Random(0)
    vectors = [(vec_id, rng.choices([-1, 0, 1], k=3)) for vec_id in range(-150, 150)]
    queries = vectors[::20]
    input_dfs = create_vectors_df(spark, queries), create_vectors_df(spark, vectors)
    result_df = top_k(*input_dfs, 7, skip_own_id, block_rows=4, shard_rows=shard_rows)
    assert_same_rows(
        rows(result_df), brute_force_top_k(queries, vectors, 7, skip_own_id)
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 0.25, 8.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (1, [3.0])], "double"
    )
    assert_same_rows(
        rows(top_k(vectors_df, vectors_df, 10)),
        brute_force_top_k(valid_rows, valid_rows, 10, zero=0.0),
    )


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    vectors = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**62, 0])]
    result_df = top_k(
        create_vectors_df(spark, [(0, [2**30, 1])]),
        create_vectors_df(spark, vectors),
        3,
    )
    top_hits = [
        (row["vec_id"], row["score"]) for row in rows(result_df.orderBy("rank"))
    ]
    assert top_hits == [(3, 2**63 - 1), (2, 2**60 + 2), (1, 2**60 + 1)]


def test_returns_no_rows_without_candidate_pairs(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1])])
    assert all(
        top_k(*input_dfs, 3).isEmpty()
        for input_dfs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )
