"""Tests for topic publishing and the Kafka record format."""

import json
from collections import defaultdict

import pytest
from pyspark.sql.functions import current_timestamp, lit, monotonically_increasing_id

from ordertrail.events.messages import order_messages, parse_messages
from ordertrail.plans.layers import reconcile_batch_and_stream, republish_lost_events
from ordertrail.schemas import (
    ENVELOPE_SCHEMA,
    LIFECYCLE_TYPES,
    MESSAGE_SCHEMA,
    MESSAGE_PAYLOAD_SCHEMA,
)
from ordertrail.session import temporary_settings
from ordertrail.sources.exports import Exports
from ordertrail.sources.topic import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from ordertrail.streaming.producer import publish_order_messages
from tests.comparison import column, rows
from tests.restarts import crash


def group_messages(messages, key_field, value_field):
    groups = defaultdict(list)
    for message in sorted(messages, key=lambda message: message["msg_offset"]):
        groups[message[key_field]].append(message[value_field])
    return groups


def assert_keyed_and_ordered_by_event_time(messages):
    for partitions in group_messages(messages, "msg_key", "msg_partition").values():
        assert len(set(partitions)) == 1
    for event_times in group_messages(
        messages, "msg_partition", "occurred_at"
    ).values():
        assert event_times == sorted(event_times)


def test_parallel_publish_preserves_event_time_order(spark, small_data):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        messages = rows(publish_order_messages(spark, small_data, partitions=5))
    assert {message["msg_partition"] for message in messages} == set(range(5))
    assert_keyed_and_ordered_by_event_time(messages)


@pytest.mark.concurrent
def test_messages_include_all_fields_and_offsets_continue_across_runs(
    spark, odd_data, folder
):
    publish_order_messages(spark, odd_data, folder)
    messages = rows(publish_order_messages(spark, odd_data, folder))
    for offsets in group_messages(messages, "msg_partition", "msg_offset").values():
        assert offsets == list(range(len(offsets)))
    assert (
        group_messages(messages, "msg_key", "event_type")["same_moment"]
        == LIFECYCLE_TYPES * 2
    )
    for message in messages:
        value = json.loads(message["msg_value"])
        assert list(value) == [*ENVELOPE_SCHEMA.names, "payload"]
        assert list(value["payload"]) == MESSAGE_PAYLOAD_SCHEMA.names


@pytest.mark.concurrent
def test_messages_round_trip_through_kafka_records(spark, odd_data):
    records = to_kafka_records(order_messages(Exports(spark, odd_data)), partitions=3)
    assert records.dtypes == [
        ("key", "binary"),
        ("value", "binary"),
        ("partition", "int"),
    ]
    broker_columns = {
        "offset": monotonically_increasing_id(),
        "timestamp": current_timestamp(),
    }
    messages = from_kafka_records(records.withColumns(broker_columns))
    assert messages.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert_keyed_and_ordered_by_event_time(rows(parse_messages(messages)))


def test_kafka_url_is_parsed_into_source_options(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/orders").read_options(500) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "500",
    }


@pytest.mark.concurrent
def test_republish_backfills_missing_events_without_new_discrepancies(
    spark, odd_data, folder
):
    def get_findings():
        return column(
            reconcile_batch_and_stream(spark, odd_data, topic=folder), "finding"
        )

    open_topic(spark, folder).append(open_topic(spark, odd_data).read())
    findings_before = get_findings()
    republished_df = republish_lost_events(
        spark, odd_data, out_dir=folder, topic=folder
    )
    assert republished_df.count() == findings_before.count("batch_only") > 0
    assert get_findings() == [
        finding for finding in findings_before if finding != "batch_only"
    ]
    assert republish_lost_events(
        spark, odd_data, out_dir=folder, topic=folder
    ).isEmpty()


def test_next_offsets_scans_messages_only_after_external_writes(
    spark, odd_data, folder, monkeypatch
):
    topic = open_topic(spark, folder)
    messages = order_messages(Exports(spark, odd_data))
    with monkeypatch.context() as patch:
        patch.setattr(FolderTopic, "read", crash)
        assert topic.send(messages) + topic.send(messages) == sum(
            topic.next_offsets().values()
        )
    topic.append(topic.read().withColumn("msg_offset", lit(10**12)))
    assert set(topic.next_offsets().values()) == {10**12 + 1}
