"""Tests that compare the generic operators with brute-force results on skewed data."""

import math
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from ordertrail.operators.components import connected_components
from ordertrail.operators.lookups import split_by_keys, find_unmatched_rows
from ordertrail.operators.pairs import Baskets
from ordertrail.operators.percentiles import exact_percentiles
from ordertrail.operators.ranking import first_per_key, top_per_large_group
from ordertrail.operators.sequence import (
    in_sequence,
    in_short_sequence,
    number_rows,
    repeat_rows,
)
from ordertrail.session import temporary_settings
from tests.comparison import assert_same_rows, column, collect_as_dict, rows

# Disable AQE coalescing, which would merge this small dataset into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(2)
    keys = ["hot"] * 1200 + [
        f"{rng.choice('az')}{rng.randrange(150)}" for _ in range(800)
    ]
    rng.shuffle(keys)
    return [
        {
            "key": key,
            "turn": index,
            "amount": rng.randrange(50),
            "note": index % 3 or None,
        }
        for index, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def by_key(readings):
    groups = defaultdict(list)
    for row in readings:
        groups[row["key"]].append(row)
    return groups


@pytest.fixture
def frame(spark, readings):
    with temporary_settings(spark, NO_COALESCE_CONF):
        yield spark.createDataFrame(
            readings, "key string, turn long, amount long, note long"
        )


def test_rows_are_numbered_without_gaps(frame, readings):
    ordered = sorted(readings, key=lambda row: (-row["amount"], row["turn"]))
    numbered = number_rows(frame, [desc("amount"), "turn"], "position")
    assert collect_as_dict(numbered, "position", "turn") == dict(
        enumerate(row["turn"] for row in ordered)
    )


def test_rows_are_numbered_per_group(frame):
    df = frame.withColumn("lane", col("turn") % 3)
    numbered = number_rows(df, ["turn"], "position", per="lane")
    assert collect_as_dict(numbered, "turn", "position") == {
        index: index // 3 for index in range(2000)
    }


@pytest.mark.parametrize(
    "place",
    [
        in_sequence,
        *[partial(in_short_sequence, longest=max_length) for max_length in (4, 2_000)],
    ],
    ids=["all in ranges", "some in ranges", "none in ranges"],
)
def test_sequences_continue_across_range_partitions(frame, by_key, place):
    expected = [
        row
        | {
            "position": index + 1,
            "is_last": row is group[-1],
            "previous_note": group[index - 1]["note"] if index else None,
            "running_amount": sum(member["amount"] for member in group[: index + 1]),
            "total_amount": sum(member["amount"] for member in group),
        }
        for group in by_key.values()
        for index, row in enumerate(group)
    ]
    sequenced = place(frame, "key", ["turn"], previous=["note"], running=["amount"])
    assert_same_rows(rows(sequenced), expected)


@pytest.mark.parametrize("place", [in_sequence, in_short_sequence])
def test_hot_key_sequence_is_split_across_partitions(frame, place):
    sequenced = place(frame, "key", ["turn"]).withColumn("task", spark_partition_id())
    assert len({row["task"] for row in rows(sequenced) if row["key"] == "hot"}) >= 3


def test_percentiles_are_exact(frame, by_key):
    expected = []
    for key, group in by_key.items():
        amounts, size = sorted(row["amount"] for row in group), len(group)
        percentiles = {
            f"p{percent}": amounts[math.ceil(size * percent / 100) - 1]
            for percent in (50, 90)
        }
        expected.append(
            {"key": key, "count": size, "mean": sum(amounts) / size} | percentiles
        )
    summary = exact_percentiles(frame, ["key"], "amount", {"p50": 50, "p90": 90})
    assert_same_rows(rows(summary), expected)


def test_selects_first_and_top_n_rows_per_key(frame, by_key):
    first_rows = first_per_key(frame, ["key"], ["turn"])
    assert_same_rows(rows(first_rows), [group[0] for group in by_key.values()])
    latest_rows = top_per_large_group(frame, ["key"], [desc("turn")], 3, "rank")
    expected = [
        row | {"rank": rank}
        for group in by_key.values()
        for rank, row in enumerate(group[::-1][:3], start=1)
    ]
    assert_same_rows(rows(latest_rows), expected)


def test_rows_are_repeated_across_chunks(spark):
    df = spark.createDataFrame(
        [("once", 1), ("often", 25_001)], "name string, times long"
    )
    repeated = repeat_rows(df, "times", "copy")
    assert column(repeated.filter("name = 'once'"), "copy") == [1]
    assert column(repeated.filter("name = 'often'"), "copy") == list(range(1, 25_002))


@pytest.mark.parametrize(
    ("filter_words", "most"), [(2**21, 500), (200, 600), (1, 10_000)]
)
def test_saturated_bloom_filter_allows_false_positives_but_no_false_negatives(
    spark, filter_words, most
):
    table = spark.range(10_000)
    batch = spark.range(9_500, 10_500).selectExpr("int(id) AS id")
    splits = split_by_keys(table, batch, ["id"], filter_words)
    candidate_ids, excluded_ids = (column(df, "id") for df in splits)
    assert sorted(candidate_ids + excluded_ids) == list(range(10_000))
    assert (
        candidate_ids[-500:] == list(range(9_500, 10_000))
        and len(candidate_ids) <= most
    )
    assert column(find_unmatched_rows(batch, table, ["id"]), "id") == list(
        range(10_000, 10_500)
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("tile_size", [4, 1_000])
@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_pair_counts_are_exact_regardless_of_basket_size(spark, tile_size, min_shared):
    rng = random.Random(3)
    sizes = [60, 45, 45, 30, 9, *rng.choices(range(1, 6), k=120)]
    transactions = [rng.choices(range(50), k=size) for size in sizes]
    basket_items = [
        (basket, item) for basket, items in enumerate(transactions) for item in items
    ]
    baskets = Baskets(
        spark.createDataFrame(basket_items, "basket int, item int"), tile_size
    )

    pair_counts = Counter(
        pair for items in transactions for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        {"a": a, "b": b, "shared": n}
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    assert_same_rows(rows(baskets.frequent_pairs(min_shared)), expected)
    assert baskets.count() == len(transactions)
    item_counts = Counter(item for items in transactions for item in set(items))
    assert collect_as_dict(baskets.item_counts(), "item", "count") == item_counts


@pytest.mark.parametrize("arrow_batch_rows", ["1", "10000"])
def test_connected_components_of_chain_star_cycle_and_self_loop(
    spark, arrow_batch_rows
):
    nodes = [f"n{i}" for i in random.Random(4).sample(range(9_999), 904)]
    chain = nodes[:600]
    star = nodes[600:900]
    cycle = nodes[900:903]
    self_loop = nodes[903:]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star[1:]],
        *pairwise(cycle * 2),
        self_loop * 2,
    ]
    edges_df = spark.createDataFrame(sorted(map(tuple, edges)), "a string, b string")

    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_batch_rows}
    with temporary_settings(spark, arrow_conf):
        component_by_node = collect_as_dict(
            connected_components(edges_df), "node", "component"
        )
    assert len(component_by_node) == len(nodes)
    for members in (chain, star, cycle, self_loop):
        (component_id,) = {component_by_node[member] for member in members}
        assert component_id in members
