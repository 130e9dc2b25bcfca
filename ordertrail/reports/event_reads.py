"""Event store queries by order, type, time, state and source. Events are not validated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, nullif

from ordertrail.defaults import NOW
from ordertrail.functions.text import non_empty
from ordertrail.functions.times import timestamp_literal, seconds_between
from ordertrail.operators.ranking import top_per_large_group
from ordertrail.operators.sequence import in_short_sequence
from ordertrail.schemas import ENVELOPE_SCHEMA, INT
from ordertrail.stores.event_store import EventFilter, read_stored_events


def order_timelines(
    spark: SparkSession, data_dir: str, order_id: str | None = None
) -> DataFrame:
    """Return the event sequence of one or all orders, with the time since each previous event."""
    events = (
        read_stored_events(spark, data_dir, EventFilter(order_id=order_id))
        .select("store_seq", "payload.order_id", "event_type", "source", "occurred_at")
        .filter(non_empty("order_id") & col("occurred_at").isNotNull())
    )
    timelines = in_short_sequence(
        events,
        "order_id",
        ["occurred_at", "store_seq"],
        previous=["event_type", "occurred_at"],
    )
    return timelines.select(
        "store_seq",
        "order_id",
        col("position").cast(INT).alias("step_no"),
        "event_type",
        "source",
        "occurred_at",
        col("previous_event_type").alias("previous_type"),
        seconds_between("previous_occurred_at", "occurred_at").alias("wait_seconds"),
        col("is_last").alias("is_latest"),
    )


def latest_events_per_type(
    spark: SparkSession, data_dir: str, limit: int = 100, as_of: str = NOW
) -> DataFrame:
    """Return the latest `limit` events of each type that occurred at or before `as_of`."""
    events = (
        read_stored_events(spark, data_dir)
        .filter(col("occurred_at") <= timestamp_literal(as_of))
        .select(
            "event_type",
            "store_seq",
            "event_id",
            "occurred_at",
            "source",
            "payload.order_id",
            "payload.customer_state",
        )
    )
    newest_first = [desc("occurred_at"), desc("store_seq")]
    latest = top_per_large_group(
        events, ["event_type"], newest_first, limit, "recency_rank"
    )
    return latest.select("event_type", "recency_rank", *events.columns[1:])


def events_by_state_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document, event and order counts and the time range per source, type and state."""
    return (
        read_stored_events(spark, data_dir)
        .groupBy("source", "event_type", "payload.customer_state")
        .agg(
            count("*").alias("document_count"),
            count_distinct("event_id").alias("event_count"),
            count_distinct(nullif("payload.order_id", lit(""))).alias("order_count"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
    )


def events_in_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-10-01",
    end: str = "2024-11-01",
    event_type: str | None = None,
    source: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Return events from `start` (inclusive) to `end` (exclusive), with optional filters."""
    event_filter = EventFilter(
        event_type=event_type, start=start, end=end, source=source, state=state
    )
    return read_stored_events(spark, data_dir, event_filter).select(
        "store_seq",
        *ENVELOPE_SCHEMA.names,
        "payload.order_id",
        "payload.customer_state",
        "payload.order_value",
    )
