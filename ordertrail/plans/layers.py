"""Merge and reconcile the batch and stream layers.

The layers generate event IDs differently, so events are keyed by order and type. Merging and
reconciling union the layers and aggregate once, which combines duplicates before the shuffle.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ordertrail.events import rules
from ordertrail.events.envelopes import envelope_columns
from ordertrail.events.messages import to_messages, read_parsed
from ordertrail.folders import output_folder
from ordertrail.functions.money import to_cents
from ordertrail.functions.text import non_empty
from ordertrail.operators.frames import materialize, union_by_name
from ordertrail.operators.ranking import first_per_key
from ordertrail.schemas import (
    ARRIVAL_ORDER,
    BATCH,
    LIFECYCLE_TYPES,
    MESSAGE_PAYLOAD_SCHEMA,
    STREAM,
    STREAM_EVENT_SCHEMA,
)
from ordertrail.sources.topic import open_topic
from ordertrail.stores.event_store import EventFilter, read_stored_events

log = logging.getLogger(__name__)

_EVENT_KEY = ["order_id", "event_type"]
_VALUE_COLUMNS = ["occurred_at", "customer_id", "customer_state", "order_value"]


def merge_batch_and_stream(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Merge and deduplicate the valid lifecycle events from the store and the topic.

    Keeps the first stored version of each event, falling back to the first message. `topic` is the
    topic location and defaults to `data_dir`.
    """
    events = _union_lifecycle_events(
        read_stored_events(spark, data_dir), read_parsed(spark, topic or data_dir)
    )
    precedence = struct(col("layer") != "store", "store_seq", *ARRIVAL_ORDER)
    return (
        rules.filter_valid(rules.with_rejection_reason(events, rules.serving_rules()))
        .groupBy(*_EVENT_KEY)
        .agg(
            min_by(struct(*_VALUE_COLUMNS, "layer"), precedence).alias("winner"),
            (F.min("layer") != F.max("layer")).alias("in_both"),
        )
        .select(*_EVENT_KEY, "winner.*", "in_both")
    )


def reconcile_batch_and_stream(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Report discrepancies between each lifecycle event's latest batch version and latest message.

    `topic` is the topic location and defaults to `data_dir`.
    """
    events = _union_lifecycle_events(
        read_stored_events(spark, data_dir, EventFilter(source=BATCH)),
        read_parsed(spark, topic or data_dir),
    )
    version = struct("occurred_at", "order_value")
    arrival_order = when(col("layer") == "topic", struct(*ARRIVAL_ORDER))
    batch, stream = col("batch"), col("stream")
    values_match = to_cents(batch["order_value"]).eqNullSafe(
        to_cents(stream["order_value"])
    )
    discrepancy = (
        when(stream.isNull(), "batch_only")
        .when(batch.isNull(), "stream_only")
        .when(~batch["occurred_at"].eqNullSafe(stream["occurred_at"]), "time_differs")
        .when(~values_match, "value_differs")
    )
    return (
        events.groupBy(*_EVENT_KEY)
        .agg(
            max_by(version, "store_seq").alias("batch"),
            max_by(version, arrival_order).alias("stream"),
        )
        .select(
            *_EVENT_KEY,
            discrepancy.alias("finding"),
            batch["occurred_at"].alias("batch_at"),
            stream["occurred_at"].alias("stream_at"),
            batch["order_value"].alias("batch_value"),
            stream["order_value"].alias("stream_value"),
        )
        .filter(col("finding").isNotNull())
    )


def republish_lost_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish and return the batch lifecycle events that are missing from the topic.

    Messages are published to `out_dir`. Pass the topic's own location to backfill it, after which
    a rerun publishes nothing.
    """
    stored_events = read_stored_events(spark, data_dir, EventFilter(source=BATCH))
    lifecycle_events = rules.with_payload_fields(stored_events).filter(
        _is_lifecycle_event()
    )
    latest_events = first_per_key(lifecycle_events, _EVENT_KEY, [desc("store_seq")])
    published_keys = read_parsed(spark, topic or data_dir).select(_EVENT_KEY).distinct()
    missing_events = materialize(
        latest_events.join(published_keys, _EVENT_KEY, "left_anti")
        .withColumns(envelope_columns(STREAM, col("order_id")))
        .select(STREAM_EVENT_SCHEMA.names)
    )
    message_cols = {
        "payload": struct(*MESSAGE_PAYLOAD_SCHEMA.names),
        "step_no": array_position(lit(LIFECYCLE_TYPES), col("event_type")),
    }
    target_topic = open_topic(spark, output_folder(spark, out_dir))
    log.info(
        "lost events sent: %d",
        target_topic.send(to_messages(missing_events.withColumns(message_cols))),
    )
    return missing_events.drop("ingested_at")


def _is_lifecycle_event() -> Column:
    return col("event_type").isin(LIFECYCLE_TYPES) & non_empty("order_id")


def _union_lifecycle_events(stored_events: DataFrame, messages: DataFrame) -> DataFrame:
    from_store = rules.with_payload_fields(stored_events).select(
        *_EVENT_KEY, *_VALUE_COLUMNS, "store_seq", lit("store").alias("layer")
    )
    from_topic = messages.select(
        *_EVENT_KEY, *_VALUE_COLUMNS, *ARRIVAL_ORDER, lit("topic").alias("layer")
    )
    return union_by_name([from_store, from_topic]).filter(_is_lifecycle_event())
