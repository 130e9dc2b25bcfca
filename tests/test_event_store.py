"""Tests for event store filtered reads, compaction and replay."""

from itertools import pairwise
from pathlib import Path

import duckdb
import pytest

from ordertrail.plans import batch, maintenance
from ordertrail.plans.recovery import rebuild_exports_from_events
from ordertrail.reports.event_reads import events_in_time_range, order_timelines
from ordertrail.schemas import LIFECYCLE_TYPES, PLACED, REVIEWED
from ordertrail.session import temporary_settings
from ordertrail.stores.event_store import EventFilter, EventStore, read_stored_events
from tests.comparison import assert_same_rows, column, rows
from tests.shop import make_event, order, make_stored_events


@pytest.fixture(scope="module")
def store_dir(spark, odd_data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store"))
    EventStore(spark, path).replace(read_stored_events(spark, odd_data))
    return path


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("wanted", "count"),
    [
        (EventFilter(), 37),
        (EventFilter(REVIEWED), 9),
        (EventFilter(""), 1),
        (EventFilter("a/b=c"), 1),
        (EventFilter(PLACED, source="stream"), 1),
        (EventFilter(state="BB"), 2),
        (EventFilter(order_id="o2"), 2),
        (EventFilter(start="2024-01-03", end="2024-01-08"), 2),
    ],
)
def test_filtered_store_read_matches_raw_dump(
    spark, odd_data, store_dir, wanted, count
):
    result = rows(read_stored_events(spark, store_dir, wanted))
    assert len(result) == count
    assert_same_rows(result, rows(read_stored_events(spark, odd_data, wanted)))


@pytest.mark.concurrent
def test_files_have_statistics_and_bloom_filters_for_data_skipping(
    spark, make_data, folder
):
    # Use distinct order IDs because Parquet omits the Bloom filter for fully dictionary-encoded columns.
    events = make_stored_events(
        *[make_event(f"e{i}", order_id=f"o{i}") for i in range(500)]
    )
    EventStore(spark, folder).append(
        read_stored_events(spark, make_data(stored_events=events))
    )
    (path,) = Path(folder).glob(f"event_store/*/type_folder={PLACED}/*.parquet")
    query = f"SELECT path_in_schema, stats_min, bloom_filter_offset FROM parquet_metadata('{path}')"
    metadata = {
        name: (min_value, bloom_offset)
        for name, min_value, bloom_offset in duckdb.sql(query).fetchall()
    }
    assert metadata["occurred_at"][0].startswith("2024-01-01")
    assert metadata["payload, order_id"][1] is not None


@pytest.mark.concurrent
def test_single_order_timeline_matches_full_report(spark, store_dir):
    all_timelines = rows(order_timelines(spark, store_dir))
    timeline = rows(order_timelines(spark, store_dir, order_id="o1"))
    assert timeline
    assert_same_rows(
        timeline, [row for row in all_timelines if row["order_id"] == "o1"]
    )


@pytest.mark.concurrent
def test_adjacent_time_ranges_have_no_gaps_or_overlap(spark, store_dir):
    def read_store_seqs(start, end):
        return column(events_in_time_range(spark, store_dir, start, end), "store_seq")

    combined = read_store_seqs("2024-01-01", "2024-01-08") + read_store_seqs(
        "2024-01-08", "2025-03-01"
    )
    assert sorted(combined) == read_store_seqs("2024-01-01", "2025-03-01")


def test_compaction_keeps_events_intact_and_leaves_no_duplicates(
    spark, odd_data, folder, job_log
):
    compacted = maintenance.compact_event_store(spark, odd_data, folder)
    originals = read_stored_events(spark, odd_data)
    assert sum(column(compacted, "copies")) == originals.count()
    expected = originals.join(compacted, "store_seq", "left_semi")
    assert_same_rows(rows(read_stored_events(spark, folder)), rows(expected))

    assert set(
        column(maintenance.compact_event_store(spark, folder, folder), "copies")
    ) == {1}
    assert job_log.messages[-1].endswith("copies removed: 0")


def test_replay_batches_are_in_event_time_order(spark, small_data, folder):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index = maintenance.replay_event_store(
            spark, small_data, folder, batch_size=100
        )
    batch_numbers = sorted(set(column(index, "batch_no")))
    batches = [
        rows(maintenance.read_replay_batch(spark, folder, batch_no))
        for batch_no in batch_numbers
    ]
    assert {len(batch) for batch in batches[:-1]} == {100}
    events = [event for batch in batches for event in batch]
    assert [event["replay_position"] for event in events] == list(range(index.count()))
    assert all(a["occurred_at"] <= b["occurred_at"] for a, b in pairwise(events))


def test_one_month_read_can_skip_most_files_after_batch_load(spark, data, folder):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        batch.load_event_store(spark, data, folder)
    query = f"""SELECT count(*), count_if(stats_min < '2024-04' AND stats_max >= '2024-03')
        FROM parquet_metadata('{folder}/event_store/*/type_folder={PLACED}/*.parquet')
        WHERE path_in_schema = 'occurred_at'"""
    [(total_files, matching_files)] = duckdb.sql(query).fetchall()
    assert total_files == 8 and 1 <= matching_files <= 2


@pytest.mark.concurrent
def test_load_into_dump_directory_preserves_existing_events(spark, make_data):
    data_dir = make_data(
        stored_events=make_stored_events(make_event("e1", "odd")),
        shop_orders=[order("o2")],
    )
    events = batch.load_event_store(spark, data_dir, data_dir)
    assert [row["event_id"] for row in rows(events.orderBy("store_seq"))][0] == "e1"
    expected_counts = dict.fromkeys([*LIFECYCLE_TYPES, "other"], 1)
    assert EventStore(spark, data_dir).type_counts() == expected_counts


@pytest.mark.concurrent
def test_rebuilt_exports_reproduce_order_events(spark, small_data, tmp_path):
    def load_order_events(exports_dir, store_name):
        events = batch.load_event_store(spark, exports_dir, str(tmp_path / store_name))
        return rows(
            events.filter(events.event_type != REVIEWED).drop(
                "store_seq", "ingested_at"
            )
        )

    originals = load_order_events(small_data, "first")
    rebuild_exports_from_events(
        spark, str(tmp_path / "first"), str(tmp_path / "rebuilt")
    )
    assert_same_rows(load_order_events(str(tmp_path / "rebuilt"), "second"), originals)


def test_events_are_colocated_by_order_and_month(spark, make_data, folder):
    data_dir = make_data(shop_orders=[order(f"o{i}") for i in range(200)])
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        batch.load_event_store(spark, data_dir, folder)
    query = f"""SELECT DISTINCT payload.order_id, regexp_extract(filename, 'part-[0-9]+')
        FROM read_parquet('{folder}/event_store/*/*/*.parquet', filename = true)"""
    order_partitions = duckdb.sql(query).fetchall()
    assert len({partition for _, partition in order_partitions}) == 8
    assert 200 <= len(order_partitions) < 200 + 8
