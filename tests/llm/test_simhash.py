"""Tests comparing SimHash near-duplicate groups with a brute-force all-pairs search."""

import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from ordertrail.llm.queries import simhash_components
from ordertrail.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparison import assert_same_rows, column, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_documents,
)

pytestmark = pytest.mark.concurrent


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_hamming_distance(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def compute_expected_components(docs: list[tuple]) -> list[dict]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct_fingerprints,
        find_pairs_within_hamming_distance(distinct_fingerprints, 3),
    )
    fingerprints_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": min(
                (i for i, other in fingerprints_with_id if other in components[value]),
                default=None,
            ),
        }
        for doc_id, value in fingerprints
    ]


def test_sample_matches_all_pairs_reference(spark, data):
    assert_same_rows(
        rows(simhash_components(spark, data)),
        compute_expected_components(read_sample_documents(data)),
    )


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_cases_match_all_pairs_reference(spark, docs):
    actual = rows(near_duplicate_groups(make_documents_df(spark, docs)))
    actual_hex = [
        row | {"fingerprint": f"{row['fingerprint'] % 2**64:016x}"} for row in actual
    ]
    assert_same_rows(actual_hex, compute_expected_components(docs))


@pytest.mark.parametrize("lane_rows", [50, 10**6])
@pytest.mark.parametrize(("radius", "tile_rows"), [(3, 2), (3, 1024), (1, 3), (5, 4)])
def test_components_are_independent_of_tiling_and_partitioning(
    spark, radius, tile_rows, lane_rows
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(5)]]
    while len(fingerprints) < 700:
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, radius, tile_rows, lane_rows
    ).collect()
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_connected_components(
        signed_fingerprints,
        find_pairs_within_hamming_distance(signed_fingerprints, radius),
    )


def test_dense_component_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = {1 << a | 1 << b for a in range(60) for b in range(60)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    assert (
        find_near_duplicate_edges(fingerprints_df).count()
        < 10 * len(fingerprints)
        < len(find_pairs_within_hamming_distance(fingerprints, 3)) / 10
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = generate_text("original", 3_000)
    duplicates = [
        (5, text),
        (5, text),
        (None, text),
        (9, text.replace("b", "B")),
        (6, f"{text} more"),
    ]
    docs_df = make_documents_df(
        spark, [*duplicates, (1, None), (2, ""), (3, generate_text("other", 50))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert column(deduplicated_df.filter(col("key") == "extra"), "doc_id") == [1, 3, 5]
