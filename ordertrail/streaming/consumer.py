"""Consume messages from the topic into the stream store."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from ordertrail.events.envelopes import order_events
from ordertrail.events.messages import order_messages, parse_messages
from ordertrail.folders import output_folder
from ordertrail.schemas import (
    BOOLEAN,
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
    STREAM,
    STREAM_EVENT_SCHEMA,
    build_schema,
)
from ordertrail.sources.exports import ORDER_EXPORTS, Exports
from ordertrail.sources.topic import Topic, open_topic
from ordertrail.streaming.positions import MessageTable, filter_new_messages
from ordertrail.streaming.runner import StreamJob

log = logging.getLogger(__name__)

RECEIVED_MESSAGE_SCHEMA = build_schema(
    MESSAGE_SCHEMA, STREAM_EVENT_SCHEMA, is_readable=BOOLEAN
)


class Consumer:
    """Writes each message from a topic to the `stream_store` table exactly once.

    Events retain their topic position and raw text, which preserves unknown fields. Malformed
    messages are quarantined in a separate partition as part of the same write.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        self.folder = folder
        self.topic = topic
        self.store = MessageTable(
            spark,
            f"{folder}/stream_store",
            RECEIVED_MESSAGE_SCHEMA,
            partition_by=["is_readable"],
        )
        self.inserted = 0

    def events(self) -> DataFrame:
        """Return the successfully parsed events in the store."""
        return self.store.read().filter("is_readable").drop("is_readable")

    def unreadable(self) -> DataFrame:
        """Return the quarantined malformed messages in their raw form."""
        return (
            self.store.read().filter(~col("is_readable")).select(MESSAGE_SCHEMA.names)
        )

    def consume(self, batch_size: int | None = None) -> int:
        """Drain the topic from the checkpoint or the start; return the inserted event count."""
        self.inserted = 0
        job = StreamJob(self.store.spark, self.folder, "consumer", batch_size)
        job.drain_batches(job.messages(self.topic), self.store_batch)
        log.info("consumer finished, events inserted: %d", self.inserted)
        return self.inserted

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping messages that are already stored."""
        parsed_df = parse_messages(filter_new_messages(batch_df, self.store))
        commit = self.store.append(parsed_df, events=count_if("is_readable"))
        self.inserted += commit.notes["events"]
        log.info("batch %d stored, events inserted so far: %d", batch_id, self.inserted)


def consume_order_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Drain the topic into the stream store, without validation; return the stored events."""
    consumer = Consumer(
        spark, output_folder(spark, out_dir), open_topic(spark, data_dir)
    )
    consumer.consume(batch_size)
    return consumer.events().select(*POSITION_SCHEMA.names, *STREAM_EVENT_SCHEMA.names)


def exports_to_stream_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Publish the exports, consume the messages, reconcile counts, and return the stored events.

    The topic is stored in `out_dir` unless `topic` specifies a location. Only events missing from
    the topic are published, so the job is safe to rerun, including on a newer export.
    """
    folder = output_folder(spark, out_dir)
    consumer = Consumer(spark, folder, open_topic(spark, topic or folder))
    # Consume the backlog first so that the store reflects everything in the topic.
    if consumer.topic.exists():
        consumer.consume(batch_size)
    prev_load_no = consumer.store.last_commit().load_no

    exports = Exports(spark, data_dir, ORDER_EXPORTS)
    messages = order_messages(exports)
    unsent_df = messages.rows.join(consumer.events(), "event_id", "left_anti")
    sent_count = consumer.topic.send(replace(messages, rows=unsent_df))
    consumer.consume(batch_size)

    # Count only this export's events, since other producers may share the topic.
    export_events_df = order_events(exports["shop_orders"], STREAM)
    stored_count = (
        consumer.store.read_loads(after=prev_load_no)
        .join(export_events_df, "event_id", "left_semi")
        .count()
    )
    if stored_count != sent_count:
        raise RuntimeError(f"{sent_count} messages were sent but {stored_count} stored")
    log.info("messages sent and stored: %d", sent_count)
    return consumer.events().select(*STREAM_EVENT_SCHEMA.names)
