"""Streaming jobs that validate or enrich each message and append it to a table.

They deduplicate against the target table instead of streaming state, so there is no lateness limit.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from ordertrail.events import rules
from ordertrail.events.envelopes import stored_payload
from ordertrail.events.facts import EVENT_FACTS, validate_order_events
from ordertrail.events.messages import parse_messages
from ordertrail.functions.text import non_empty
from ordertrail.operators.frames import cached, count_by
from ordertrail.operators.lookups import prefilter_by_keys, find_unmatched_rows
from ordertrail.operators.ranking import first_per_key
from ordertrail.schemas import (
    ARRIVAL_ORDER,
    BOOLEAN,
    MESSAGE_SCHEMA,
    MESSAGE_PAYLOAD_SCHEMA,
    POSITION_SCHEMA,
    STREAM_EVENT_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from ordertrail.sources.exports import read_export
from ordertrail.sources.topic import FolderTopic, open_topic
from ordertrail.stores.event_store import EventStore
from ordertrail.streaming.positions import MessageTable, filter_new_messages
from ordertrail.streaming.runner import StreamJob

log = logging.getLogger(__name__)

RECEIVED_EVENT_SCHEMA = build_schema(
    POSITION_SCHEMA, STREAM_EVENT_SCHEMA, appended_at=TIMESTAMP
)


def stream_fact_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load each event's first valid message from the topic into `fct_events`; return the table."""
    job = StreamJob.open(spark, out_dir, "fact_events", batch_size)
    fact_table = EVENT_FACTS.table(spark, job.folder)

    def insert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            skipped_by_reason = count_by(batch_df, "reason")
            valid_count = skipped_by_reason.pop(None, 0)
            deduplicated = first_per_key(
                rules.filter_valid(batch_df), EVENT_FACTS.key, ARRIVAL_ORDER
            )
            inserted_count = fact_table.insert_absent_batch(deduplicated).rows
        log.info(
            "fct_events: %d valid, %d inserted, skipped %s",
            valid_count,
            inserted_count,
            skipped_by_reason,
        )

    candidates = validate_order_events(job.parsed(data_dir))
    candidates = candidates.select(*EVENT_FACTS.schema.names, *ARRIVAL_ORDER, "reason")
    job.drain_batches(candidates, insert_batch)
    return fact_table.read()


def stream_into_event_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Append the first message for each event id to the event store, alongside the batch events.

    Reads, replays and fact syncs then cover both the batch and streaming layers. Messages need an
    event id but are not otherwise validated. A new store is seeded with any events stored next to
    the topic. Returns the store's events, limited to the fields that messages contain.
    """
    job = StreamJob.open(spark, out_dir, "event_store", batch_size)
    history_dir = (
        data_dir if isinstance(open_topic(spark, data_dir), FolderTopic) else None
    )
    store = EventStore.for_adding(spark, job.folder, history_dir)

    def insert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(
            first_per_key(batch_df, ["event_id"], ARRIVAL_ORDER)
        ) as deduplicated:
            new_events = find_unmatched_rows(deduplicated, store.read(), ["event_id"])
            payload = stored_payload(MESSAGE_PAYLOAD_SCHEMA.names)
            commit = store.append(new_events.withColumn("payload", payload))
        log.info("events inserted: %d", commit.rows)

    messages = job.parsed(data_dir).filter(col("event_id").isNotNull())
    job.drain_batches(messages.select(RECEIVED_EVENT_SCHEMA.names), insert_batch)
    return rules.with_payload_fields(store.read()).select(STREAM_EVENT_SCHEMA.names)


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Route valid messages to `clean_events` and rejected ones to `dead_letters`.

    Returns the dead letters, each with its raw message and rejection reason. An event counts as
    future-dated if its event time is later than its arrival time.
    """
    job = StreamJob.open(spark, out_dir, "dead_letters", batch_size)
    clean_table = MessageTable(
        spark, f"{job.folder}/clean_events", RECEIVED_EVENT_SCHEMA
    )
    dead_letter_table = MessageTable(
        spark, f"{job.folder}/dead_letters", build_schema(MESSAGE_SCHEMA, reason=STRING)
    )

    def route_batch(batch_df: DataFrame, _batch_id: int) -> None:
        messages = parse_messages(
            filter_new_messages(batch_df, clean_table, dead_letter_table)
        )
        validated = rules.with_rejection_reason(messages, rules.message_rules())
        # Only dead letters store the raw value, so avoid caching it for valid messages.
        raw_value = when(isnotnull("reason"), col("msg_value"))
        with cached(validated.withColumn("msg_value", raw_value)) as cached_df:
            clean_commit = clean_table.append(rules.filter_valid(cached_df))
            dead_letter_commit = dead_letter_table.append(
                rules.filter_rejected(cached_df).hint("rebalance")
            )
        log.info(
            "clean events: %d, dead letters: %d",
            clean_commit.rows,
            dead_letter_commit.rows,
        )

    job.drain_batches(job.messages(open_topic(spark, data_dir)), route_batch)
    return dead_letter_table.read().select(
        *POSITION_SCHEMA.names, "appended_at", "msg_key", "msg_value", "reason"
    )


def enrich_from_customers(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Fill missing city and state from the customer table, and flag conflicting states."""
    customer_lookup = customers.select(
        "customer_id", struct("customer_state", "customer_city").alias("on_file")
    )
    state_differs = col("customer_state") != col("on_file.customer_state")
    enriched_columns = {
        "customer_known": isnotnull("on_file"),
        "state_conflict": state_differs.eqNullSafe(True),
        "customer_state": coalesce("customer_state", "on_file.customer_state"),
        "customer_city": coalesce("customer_city", "on_file.customer_city"),
    }
    return (
        events.join(customer_lookup, "customer_id", "left")
        .withColumns(enriched_columns)
        .drop("on_file")
    )


def stream_customer_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Enrich events that have a customer id from the export and append them to `enriched_events`.

    `topic` is the topic location and defaults to `data_dir`.
    """
    job = StreamJob.open(spark, out_dir, "customer_enrichment", batch_size)
    schema = build_schema(
        RECEIVED_EVENT_SCHEMA, customer_known=BOOLEAN, state_conflict=BOOLEAN
    )
    enriched_table = MessageTable(spark, f"{job.folder}/enriched_events", schema)
    customers = read_export(spark, data_dir, "shop_customers")

    # Join per micro-batch so Spark can split partitions skewed by a hot customer key.
    def enrich_batch(batch_df: DataFrame, _batch_id: int) -> None:
        events = parse_messages(filter_new_messages(batch_df, enriched_table)).select(
            RECEIVED_EVENT_SCHEMA.names
        )
        with cached(events.filter(non_empty("customer_id"))) as customer_events:
            batch_customers = prefilter_by_keys(
                customers, customer_events, ["customer_id"]
            )
            enriched_table.append(
                enrich_from_customers(customer_events, batch_customers)
            )

    job.drain_batches(job.messages(open_topic(spark, topic or data_dir)), enrich_batch)
    return enriched_table.read().select(
        *POSITION_SCHEMA.names,
        "event_id",
        "customer_id",
        "customer_known",
        "customer_state",
        "customer_city",
        "state_conflict",
    )
