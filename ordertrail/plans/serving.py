"""Jobs that load the fact tables from the event store.

An event store is read incrementally, starting after the last synced load. A plain dump is read
in full.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from ordertrail.events import rules
from ordertrail.events.facts import (
    EVENT_FACTS,
    FACTS,
    ITEM_FACTS,
    REVIEW_FACTS,
    FactDefinition,
)
from ordertrail.folders import output_folder
from ordertrail.operators.frames import count_by, materialize, union_by_name
from ordertrail.preview import log_rows
from ordertrail.stores.documents import ConnectionFactory
from ordertrail.stores.event_store import EventFilter, EventStore, read_stored_events
from ordertrail.stores.relational import copy_to_database
from ordertrail.stores.serving import ServingLayer

log = logging.getLogger(__name__)


def sync_serving_layer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load all three fact tables, inserting only new keys; return their row counts.

    Pass a `run_id` so that an interrupted run can resume without reloading completed tables.
    """
    row_counts = _sync_serving_layer(
        spark, FACTS, data_dir, out_dir, run_id
    ).breakdown()
    log_rows(log, "rows in the fact tables", row_counts)
    return row_counts


def sync_fact_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `fct_events` with the first valid version of each order event; return the table."""
    return _sync_serving_layer(spark, [EVENT_FACTS], data_dir, out_dir).read(
        EVENT_FACTS
    )


def sync_fact_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `fct_reviews` with the first valid version of each review event; return the table."""
    return _sync_serving_layer(spark, [REVIEW_FACTS], data_dir, out_dir).read(
        REVIEW_FACTS
    )


def sync_fact_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `fct_order_items` from the item lists of placed orders; return the table.

    Items missing a key field (order ID or position) go to `quarantine_order_items`.
    """
    return _sync_serving_layer(spark, [ITEM_FACTS], data_dir, out_dir).read(ITEM_FACTS)


def sync_facts_to_database(
    spark: SparkSession,
    data_dir: str,
    connect: ConnectionFactory,
    placeholder: str = "%s",
    connections: int = 16,
) -> DataFrame:
    """Create and load the three fact tables in an external database; return the counts per table.

    `connect` opens a DB-API connection, and `placeholder` is the driver's parameter marker.
    `connections` limits the number of concurrent writers. Existing rows are never overwritten.
    """
    table_stats = []
    for fact in FACTS:
        events = read_stored_events(spark, data_dir, EventFilter(fact.event_type))
        fact_rows = fact.rows(events).coalesce(connections)
        write_stats = copy_to_database(fact, fact_rows, connect, placeholder)
        rejected_counts = count_by(
            rules.filter_rejected(fact.candidates(events)), "reason"
        )
        log.info("%s: %s, skipped %s", fact.name, write_stats, rejected_counts)
        table_stats.append(
            write_stats.as_row(spark).select(lit(fact.name).alias("fact_table"), "*")
        )
    return union_by_name(table_stats)


def reprocess_corrected_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stale rows in `fct_events` with the corrections that a regular sync ignores.

    Missing events are inserted in their first version, as in a regular sync. Then the last valid
    version of each event that was stored more than once is upserted. Returns the table, with
    `corrected` set where those two versions differ in any column other than `ingested_at`.
    """
    versions = materialize(
        _get_first_and_last_versions(read_stored_events(spark, data_dir))
    )
    multi_version_events = versions.filter(col("later").isNotNull())

    table = EVENT_FACTS.table(spark, output_folder(spark, out_dir))
    insert_commit = table.insert_absent(versions.select("first.*"), synced=True)
    upsert_commit = table.upsert(
        table.differing(multi_version_events.select("later.*"))
    )
    log.info(
        "fct_events: %d rows inserted, %d replaced",
        insert_commit.rows,
        upsert_commit.rows,
    )

    first, last = (
        col(version).dropFields("ingested_at") for version in ("first", "later")
    )
    correction_flags = multi_version_events.select(
        "later.event_id", (first != last).alias("corrected")
    )
    return (
        table.read()
        .join(correction_flags, "event_id", "left")
        .fillna({"corrected": False})
    )


def _get_first_and_last_versions(events: DataFrame) -> DataFrame:
    """Return each event's `first` valid fact row and its last as `later` (null if only one)."""
    row = struct(*EVENT_FACTS.schema.names)
    return (
        rules.filter_valid(EVENT_FACTS.candidates(events))
        .groupBy("event_id")
        .agg(
            min_by(row, "store_seq").alias("first"),
            when(count("*") > 1, max_by(row, "store_seq")).alias("later"),
        )
        .drop("event_id")
    )


def _sync_serving_layer(
    spark: SparkSession,
    facts: Sequence[FactDefinition],
    data_dir: str,
    out_dir: str | None,
    run_id: str | None = None,
) -> ServingLayer:
    layer = ServingLayer(spark, output_folder(spark, out_dir))
    store = EventStore(spark, data_dir)
    if store.table.exists():
        layer.catch_up(store, facts, run_id)
    else:
        layer.sync(read_stored_events(spark, data_dir), facts, run_id)
    return layer
