"""Incremental batch job that applies delivered files to the exports, event store and fact tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, get, isnull, lit, when

from ordertrail.events.increments import NewEvents
from ordertrail.events.rules import filter_rejected, filter_valid
from ordertrail.folders import output_folder
from ordertrail.operators.frames import materialize, union_by_name
from ordertrail.operators.lookups import find_unmatched_rows
from ordertrail.operators.ranking import first_per_key
from ordertrail.plans.landing import record_quarantine_table
from ordertrail.schemas import EXPORT_SCHEMAS, LINE_KEY
from ordertrail.session import run_concurrently
from ordertrail.sources import deliveries
from ordertrail.sources.deliveries import DELIVERY_ORDER
from ordertrail.sources.exports import Exports, save_exports
from ordertrail.stores.event_store import EventStore
from ordertrail.stores.serving import ServingLayer
from ordertrail.stores.table import LOAD_NO

log = logging.getLogger(__name__)

# Merge keys for the tables that are upserted and for those that are insert-only.
_UPSERT_KEYS = {
    "shop_orders": ["order_id"],
    "shop_customers": ["customer_id"],
    "shop_products": ["product_id"],
}
_INSERT_KEYS = {"order_items": LINE_KEY, "order_reviews": ["review_id", "order_id"]}


def deliveries_to_event_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Merge all delivered files into the exports, then store and sync the resulting events.

    Files are read from `inbox`, which defaults to `data_dir`. The updated exports are saved as
    tables in `out_dir`, and invalid records go to `quarantine_deliveries`. Events from the
    unmodified exports are appended first, and stored events are immutable, so the job is
    idempotent. Returns the events stored after the last load that added events from the exports.
    """
    folder = output_folder(spark, out_dir)
    exports = Exports(spark, data_dir)
    store = EventStore.for_adding(spark, folder)
    last_commit = store.table.last_commit()
    last_load = coalesce(
        F.max(LOAD_NO),
        lit(last_commit.notes.get("last_export_load", last_commit.load_no)),
    )
    records = deliveries.split_raw_records(
        deliveries.read_deliveries(spark, inbox or data_dir)
    )
    export_commit, checked_records, _ = run_concurrently(
        spark,
        lambda: store.append(
            NewEvents.find(exports, store).rows(), last_export_load=last_load
        ),
        lambda: materialize(records.withColumn("reason", _rejection_reason())),
        exports.report_sizes,
    )

    quarantine = record_quarantine_table(spark, f"{folder}/quarantine_deliveries")
    quarantine_commit, updated_exports, changed_order_ids = run_concurrently(
        spark,
        lambda: quarantine.insert_absent(
            filter_rejected(checked_records).hint("rebalance")
        ),
        lambda: save_exports(
            {
                name: _apply_records(exports, name, checked_records)
                for name in EXPORT_SCHEMAS
            },
            folder,
        ),
        lambda: materialize(_get_changed_order_ids(checked_records)),
    )
    delivery_commit = store.append(
        NewEvents.find(updated_exports, store, changed_order_ids).rows()
    )
    log.info("records set aside: %d", quarantine_commit.rows)
    log.info(
        "events inserted: %d from the exports, %d from deliveries",
        export_commit.rows,
        delivery_commit.rows,
    )
    ServingLayer(spark, folder).catch_up(store)

    return store.table.read_loads(after=export_commit.notes["last_export_load"]).select(
        "payload.order_id",
        "event_type",
        "payload.review_id",
        "occurred_at",
        "payload.customer_id",
        "payload.customer_state",
        "payload.order_value",
        "payload.review_score",
    )


def _rejection_reason() -> Column:
    """Return the rejection reason for a raw record of any table, or null if it is valid."""
    null_key_conditions = [
        (col("table_name") == name)
        & isnull(get("fields", EXPORT_SCHEMAS[name].names.index(column)))
        for name, key in (_UPSERT_KEYS | _INSERT_KEYS).items()
        for column in key
    ]
    return coalesce(
        deliveries.malformed_record_reason(),
        *[when(cond, "missing_key") for cond in null_key_conditions],
    )


def _get_valid_records(records: DataFrame, table_name: str) -> DataFrame:
    return deliveries.with_typed_columns(
        filter_valid(records).filter(col("table_name") == table_name), table_name
    )


def _get_changed_order_ids(records: DataFrame) -> DataFrame:
    """Return the `order_id` of each valid order and review. No other record can add an event."""
    table_names = ["shop_orders", "order_reviews"]
    return union_by_name(
        _get_valid_records(records, name).select("order_id") for name in table_names
    )


def _apply_records(exports: Exports, table_name: str, records: DataFrame) -> DataFrame:
    """Merge a table's valid records into its export in delivery order."""
    existing = exports[table_name]
    incoming = _get_valid_records(records, table_name)
    if key := _UPSERT_KEYS.get(table_name):
        latest_records = first_per_key(
            incoming, key, [desc(column) for column in DELIVERY_ORDER]
        )
        return union_by_name(
            [existing.join(incoming.select(key), key, "left_anti"), latest_records]
        )
    key = _INSERT_KEYS[table_name]
    return union_by_name(
        [
            existing,
            first_per_key(
                find_unmatched_rows(incoming, existing, key), key, DELIVERY_ORDER
            ),
        ]
    )
