"""Tests for streaming jobs across micro-batches and runs, with redeliveries, late data and crashes."""

import os
from datetime import UTC
from pathlib import Path

import pytest

from ordertrail.definitions import sql_definition
from ordertrail.plans.maintenance import compact_table, read_table
from ordertrail.plans.serving import sync_fact_events
from ordertrail.reports.dashboard import dashboard_headline_kpis
from ordertrail.schemas import APPROVED, MESSAGE_SCHEMA, SHIPPED
from ordertrail.sources.topic import open_topic
from ordertrail.stores.event_store import EventStore, read_stored_events
from ordertrail.streaming import (
    consumer,
    dedup,
    live_figures,
    monitor,
    order_tracking,
    routing,
)
from ordertrail.streaming.runner import STATE_PARTITIONS_CONF, StreamJob
from tests import odd_shop
from tests.comparison import (
    assert_matches_sql,
    column,
    collect_as_dict,
    rows,
    query_duckdb,
)
from tests.restarts import remove_last_batch_commit
from tests.shop import (
    day,
    make_event,
    make_event_json,
    make_message,
    order,
    make_stored_events,
    write_rows,
)


class FileTopicWriter:
    """Append to a file-based topic one file at a time. All files share a modification time."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._files = 0

    def add(self, *messages: dict) -> None:
        self._files += 1
        path = Path(
            self.folder, "order_messages.parquet", f"part-{self._files}.parquet"
        )
        write_rows(path, MESSAGE_SCHEMA, list(messages))
        os.utime(path, (1e9, 1e9))

    def run(self, job, spark, batch_size=None):
        return job(spark, self.folder, f"{self.folder}/out", batch_size=batch_size)

    def link(self, data_dir: str, *tables: str) -> None:
        for table in tables:
            Path(self.folder, f"{table}.parquet").symlink_to(
                f"{data_dir}/{table}.parquet"
            )


@pytest.fixture(scope="module")
def arrivals(data):
    query = (
        "SELECT * FROM order_messages ORDER BY appended_at, msg_partition, msg_offset"
    )
    return query_duckdb(data, query)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "job",
    [
        order_tracking.stream_overdue_shipments,
        order_tracking.stream_order_state,
        live_figures.stream_hourly_event_counts,
        live_figures.stream_live_state_kpis,
        live_figures.stream_trending_categories,
        routing.stream_fact_events,
        routing.stream_into_event_store,
        routing.stream_dead_letters,
        routing.stream_customer_enrichment,
        consumer.consume_order_messages,
    ],
)
def test_output_is_unaffected_by_batching_redelivery_or_crash(
    spark, data, arrivals, tmp_path, job
):
    writer = FileTopicWriter(tmp_path)
    chunk_size = len(arrivals) // 3
    writer.add(*arrivals[:chunk_size])
    writer.add(*arrivals[chunk_size - 50 : 2 * chunk_size])
    writer.link(data, "shop_customers", "stored_events")
    reference_sql = sql_definition(job.__name__)
    assert_matches_sql(
        writer.run(job, spark, chunk_size + 100), writer.folder, reference_sql
    )

    remove_last_batch_commit(f"{writer.folder}/out")
    writer.add(*arrivals[2 * chunk_size :], *arrivals[:50])
    assert_matches_sql(
        writer.run(job, spark, chunk_size + 100), writer.folder, reference_sql
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("batch_size", [1_100, 10_000, None])
@pytest.mark.parametrize(
    "job",
    [
        routing.stream_fact_events,
        routing.stream_into_event_store,
        live_figures.stream_live_state_kpis,
    ],
)
def test_dedup_keeps_earliest_arrival_across_interleaved_files(
    spark, data, arrivals, tmp_path, job, batch_size
):
    writer = FileTopicWriter(tmp_path)
    for start in (2, 1, 0):
        writer.add(*arrivals[start::3])
    writer.link(data, "stored_events")
    assert_matches_sql(
        writer.run(job, spark, batch_size), data, sql_definition(job.__name__)
    )


@pytest.mark.concurrent
def test_batch_size_can_change_between_runs(spark, tmp_path, folder):
    writer = FileTopicWriter(tmp_path)
    writer.add()
    assert writer.run(consumer.consume_order_messages, spark, 1).isEmpty()
    for offset, batch_size in enumerate([None, 1, None]):
        writer.add(make_message(offset, "{}"))
        assert (
            writer.run(consumer.consume_order_messages, spark, batch_size).count()
            == offset + 1
        )
        remove_last_batch_commit(folder)


@pytest.mark.parametrize(
    ("job", "state_rows"),
    [
        (live_figures.stream_hourly_event_counts, 0),
        (live_figures.stream_trending_categories, 2),
        (live_figures.stream_live_state_kpis, 2),
    ],
)
def test_state_has_at_most_one_row_per_order(
    spark, tmp_path, monkeypatch, job, state_rows
):
    progress, drain = [], StreamJob.drain
    monkeypatch.setattr(
        StreamJob, "drain", lambda *args, **kw: progress.extend(drain(*args, **kw))
    )
    writer = FileTopicWriter(tmp_path)
    for offset in range(6):
        fields = {
            "order_id": f"o{offset % 2}",
            "occurred_at": day(offset),
            "product_category": "a",
        }
        writer.add(make_message(offset, make_event_json(f"m{offset}", **fields)))
    writer.run(job, spark)
    assert (
        sum(state.numRowsTotal for state in progress[-1].stateOperators) == state_rows
    )


@pytest.mark.concurrent
def test_publish_and_consume_rerun_sends_only_new_events(spark, make_data, folder):
    initial_export = make_data(shop_orders=[order("o1", times=[day(0)])])
    updated_export = make_data(shop_orders=[order("o1")])
    exports = [initial_export, updated_export, updated_export]
    runs = [
        consumer.exports_to_stream_store(spark, export, folder) for export in exports
    ]
    assert [
        len(collect_as_dict(events, "event_id", "event_type")) for events in runs
    ] == [1, 4, 4]
    assert open_topic(spark, folder).read().count() == 4


@pytest.mark.concurrent
def test_consumer_resumes_and_retains_malformed_messages(spark, tmp_path, folder):
    writer = FileTopicWriter(tmp_path)

    def make_consumer():
        return consumer.Consumer(spark, folder, open_topic(spark, writer.folder))

    # The truncated JSON value is synthetic test data.
    writer.add(
        make_message(0, make_event_json("m1", coupon="SPRING")),
        make_message(1, '{"event_id": "m'),
    )
    assert make_consumer().consume() == 1
    writer.add(make_message(2, make_event_json("m1")))
    assert [make_consumer().consume(), make_consumer().consume()] == [1, 0]
    assert (
        "SPRING"
        in collect_as_dict(make_consumer().events(), "msg_offset", "msg_value")[0]
    )
    assert rows(make_consumer().unreadable()) == [make_message(1, '{"event_id": "m')]


@pytest.mark.concurrent
def test_offset_lookup_prunes_loads_outside_batch_time_range(spark, tmp_path, folder):
    writer = FileTopicWriter(tmp_path)
    topic_consumer = consumer.Consumer(spark, folder, open_topic(spark, writer.folder))
    for offset, append_day in enumerate([1, 3, 2]):
        writer.add(make_message(offset, "{}", day(append_day)))
        topic_consumer.consume()
    range_micros = [
        int(day(day_no).replace(tzinfo=UTC).timestamp()) * 10**6 for day_no in (2, 3)
    ]
    positions = topic_consumer.store.positions_between(*range_micros)
    assert (column(positions, "msg_offset"), len(positions.inputFiles())) == ([1, 2], 2)

    compact_table(spark, topic_consumer.store.path)
    writer.add()
    writer.add(make_message(1, "{}", day(3)), make_message(3, "{}", day(3)))
    assert topic_consumer.consume(batch_size=1) == 1


@pytest.mark.concurrent
def test_each_message_is_routed_to_clean_or_dead_letter_table(spark, tmp_path, folder):
    writer = FileTopicWriter(tmp_path)
    writer.add(
        make_message(0, make_event_json("m1")),
        make_message(1, make_event_json("m2", order_value=-1)),
    )
    writer.run(routing.stream_dead_letters, spark)
    # Simulate a crash between the two table writes.
    remove_last_batch_commit(folder)
    Path(folder, "dead_letters/_commits/0000000001.json").unlink()

    dead_letters = writer.run(routing.stream_dead_letters, spark)
    assert collect_as_dict(dead_letters, "msg_offset", "reason") == {
        1: "negative_value"
    }
    assert column(read_table(spark, f"{folder}/clean_events"), "msg_offset") == [0]


def test_bounded_dedup_drops_only_duplicates_and_late_events(spark, tmp_path, job_log):
    writer = FileTopicWriter(tmp_path)

    def build_message(offset, event_id, event_day):
        return make_message(
            offset, make_event_json(event_id, occurred_at=day(event_day))
        )

    writer.add(
        build_message(0, "first", 5),
        build_message(1, "first", 5),
        build_message(2, "future", 9_000),
    )
    writer.run(dedup.stream_dedup_bounded_lateness, spark)
    writer.add(build_message(3, "first", 5), build_message(4, "just in time", 4.001))
    writer.add(*[build_message(offset, "late", 3) for offset in (5, 6, 7)])
    events = writer.run(dedup.stream_dedup_bounded_lateness, spark)
    assert column(events, "event_id") == ["first", "just in time"]
    assert job_log.messages[-1] == "messages dropped as late: 3"


@pytest.mark.concurrent
def test_alerts_open_after_deadline_and_update_on_late_events(spark, tmp_path):
    writer = FileTopicWriter(tmp_path)

    def refresh_alerts():
        alerts = writer.run(order_tracking.stream_overdue_shipments, spark)
        return collect_as_dict(alerts, "order_id", "alert_state")

    def build_message(offset, order_id, event_type, event_day, append_day):
        value = make_event_json(
            f"m{offset}", event_type, order_id=order_id, occurred_at=day(event_day)
        )
        return make_message(offset, value, day(append_day))

    order_ids = ["silent", "punctual", "slow"]
    writer.add(
        *[
            build_message(offset, order_id, APPROVED, 0, 5)
            for offset, order_id in enumerate(order_ids)
        ]
    )
    assert refresh_alerts() == {}
    writer.add(make_message(3, None, day(5.001)))
    assert refresh_alerts() == dict.fromkeys(order_ids, "open")
    writer.add(
        build_message(4, "punctual", SHIPPED, 5, 8),
        build_message(5, "slow", SHIPPED, 7, 8),
    )
    assert refresh_alerts() == {"silent": "open", "slow": "shipped_late"}


@pytest.mark.concurrent
def test_monitor_records_each_batch_once_with_offset_lag(spark, tmp_path, folder):
    writer = FileTopicWriter(tmp_path)
    writer.add(make_message(0, make_event_json("m1")), make_message(1, None))
    writer.add(
        make_message(1, None),
        make_message(2, make_event_json("m2")),
        make_message(7, "{}", partition=1),
    )
    writer.run(monitor.stream_progress_monitor, spark, batch_size=3)
    remove_last_batch_commit(folder)
    progress = rows(writer.run(monitor.stream_progress_monitor, spark, batch_size=3))

    metrics = [
        "rows_read",
        "rows_stored",
        "rows_rejected",
        "rows_repeated",
        "offset_lag",
    ]
    actual = [
        [row[name] for name in ("batch_id", "msg_partition", *metrics)]
        for row in progress
    ]
    assert sorted(actual) == [
        [0, 0, 3, 1, 1, 1, 1],
        [0, 1, 0, 0, 0, 0, 1],
        [1, 0, 1, 1, 0, 0, 0],
        [1, 1, 1, 1, 0, 0, 0],
    ]
    assert all(row["rows_per_second"] > 0 for row in progress if row["rows_read"])


@pytest.mark.concurrent
def test_fact_table_includes_stream_and_batch_events(
    spark, make_data, tmp_path, folder
):
    writer = FileTopicWriter(tmp_path)
    batch_events = read_stored_events(
        spark, make_data(stored_events=make_stored_events(make_event("e1")))
    )
    EventStore(spark, folder).append(batch_events)
    writer.add(make_message(0, make_event_json("m1")))
    writer.run(routing.stream_into_event_store, spark)
    facts = sync_fact_events(spark, folder, folder)
    assert collect_as_dict(facts, "event_id", "source") == {
        "e1": "batch",
        "m1": "stream",
    }


@pytest.mark.concurrent
def test_streaming_into_dump_folder_leaves_batch_dashboard_unchanged(spark, make_data):
    data_dir = make_data(**odd_shop.TABLES)
    kpis_before = rows(dashboard_headline_kpis(spark, data_dir))
    events = routing.stream_into_event_store(spark, data_dir, data_dir)
    assert_matches_sql(events, data_dir, sql_definition("stream_into_event_store"))
    assert rows(dashboard_headline_kpis(spark, data_dir)) == kpis_before


@pytest.mark.concurrent
def test_state_partitions_are_independent_of_shuffle_partitions(
    spark, odd_data, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    session.conf.set(STATE_PARTITIONS_CONF, "2")
    order_tracking.stream_order_state(session, odd_data, folder)
    assert len(list(Path(folder).glob("_progress/order_state/state/0/[0-9]*"))) == 2
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"
