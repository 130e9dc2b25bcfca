"""The batch layer: extract enriched orders, transform them into events, load the event store."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordertrail.events import envelopes
from ordertrail.events.enrichment import enrich_orders
from ordertrail.events.envelopes import ORDER_FIELDS, REVIEW_FIELDS, json_payload
from ordertrail.events.increments import NewEvents
from ordertrail.folders import output_folder
from ordertrail.operators.frames import count_by
from ordertrail.preview import log_rows
from ordertrail.schemas import ENVELOPE_SCHEMA, EVENT_SCHEMA
from ordertrail.session import run_concurrently
from ordertrail.sources.exports import ORDER_EXPORTS, Exports
from ordertrail.stores.event_store import EventStore
from ordertrail.stores.table import Table, save_as_table

log = logging.getLogger(__name__)


def extract_enriched_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every order with its customer location, sorted line items and totals.

    Writes the `enriched_orders` table and logs its row count, schema and three sample rows.
    """
    exports = Exports(spark, data_dir, ORDER_EXPORTS)
    enriched = enrich_orders(exports).drop("product_category")
    table = Table(
        spark, f"{output_folder(spark, out_dir)}/enriched_orders", enriched.schema
    )
    write_result, _ = run_concurrently(
        spark, partial(table.replace, enriched), exports.report_sizes
    )
    log.info("enriched orders: %d\n%s", write_result.rows, enriched.schema.treeString())
    log_rows(log, "first enriched orders", table.read(), limit=3)
    return table.read()


def transform_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one event with a JSON payload for each lifecycle step that an order has reached."""
    exports = Exports(spark, data_dir, ORDER_EXPORTS)
    # Enrichment neither adds nor drops orders, so the steps can be counted without a join.
    steps = envelopes.explode_lifecycle_steps(exports["shop_orders"])
    run_concurrently(spark, partial(_report_event_types, steps), exports.report_sizes)
    return _build_json_order_events(exports).select(
        *ENVELOPE_SCHEMA.names,
        "order_id",
        "customer_id",
        "order_status",
        "customer_state",
        "customer_city",
        "order_value",
        "freight_value",
        "item_count",
        "payload",
    )


def transform_review_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one event with a JSON payload per dated review, enriched with the order's customer."""
    exports = Exports(
        spark, data_dir, ["order_reviews", "shop_orders", "shop_customers"]
    )
    events = envelopes.review_events(exports, json_payload(REVIEW_FIELDS))
    return events.select(*ENVELOPE_SCHEMA.names, *REVIEW_FIELDS, "payload")


def transform_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union order and review events into one log of envelopes with JSON payloads.

    Writes the `event_log` table for systems that consume events without a fixed payload schema.
    """
    exports = Exports(spark, data_dir)
    orders = _build_json_order_events(exports).select(EVENT_SCHEMA.names)
    reviews = envelopes.review_events(exports, json_payload(REVIEW_FIELDS)).select(
        EVENT_SCHEMA.names
    )
    path = f"{output_folder(spark, out_dir)}/event_log"
    events = save_as_table(orders.unionByName(reviews), path)
    _report_event_types(events)
    log_rows(log, "first events", events, limit=3)
    return events


def load_event_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the five exports in `data_dir` into the event store in `out_dir` and return its events.

    Only new events are inserted, so the load is idempotent and can follow an older export. No
    validation is applied. Malformed CSV records are loaded with nulls for unparseable fields, and
    their raw text is quarantined in the `malformed_export_records` table.
    """
    folder = output_folder(spark, out_dir)
    exports = Exports(spark, data_dir)
    store = EventStore.for_adding(spark, folder)
    malformed = exports.malformed_records().hint("rebalance")
    quarantine = Table(spark, f"{folder}/malformed_export_records", malformed.schema)
    inserted, quarantined, _ = run_concurrently(
        spark,
        lambda: store.append(NewEvents.find(exports, store).rows()),
        lambda: quarantine.replace(malformed),
        exports.report_sizes,
    )
    log.info(
        "events inserted: %d, malformed records: %d", inserted.rows, quarantined.rows
    )
    _log_type_counts(store.type_counts())
    return store.read()


def _build_json_order_events(exports: Exports) -> DataFrame:
    orders = envelopes.orders_with_payload(exports, json_payload(ORDER_FIELDS))
    return envelopes.order_events(orders)


def _report_event_types(events: DataFrame) -> None:
    _log_type_counts(count_by(events, "event_type"))


def _log_type_counts(counts: dict[str, int]) -> None:
    log.info("events: %d in all, by type %s", sum(counts.values()), counts)
