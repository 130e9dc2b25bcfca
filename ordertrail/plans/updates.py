"""Jobs that merge delivered files into the orders and order totals."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from ordertrail.events.enrichment import line_totals, order_totals
from ordertrail.events.rules import filter_rejected, filter_valid
from ordertrail.folders import output_folder
from ordertrail.functions.money import sum_amounts
from ordertrail.operators.frames import cached, materialize, union_by_name
from ordertrail.operators.lookups import find_unmatched_rows
from ordertrail.operators.ranking import first_per_key
from ordertrail.plans.landing import record_quarantine_table
from ordertrail.schemas import (
    DOUBLE,
    EXPORT_SCHEMAS,
    LINE_KEY,
    LONG,
    STRING,
    build_schema,
)
from ordertrail.session import run_concurrently
from ordertrail.sources import deliveries
from ordertrail.sources.deliveries import DELIVERY_ORDER, read_deliveries
from ordertrail.sources.exports import read_export
from ordertrail.stores.table import Table, save_as_table

log = logging.getLogger(__name__)

ORDER_TOTALS_SCHEMA = build_schema(
    order_id=STRING, order_value=DOUBLE, freight_value=DOUBLE, item_count=LONG
)


def merge_orders(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest record for each order and add the merge `outcome` to every row.

    A full outer join would always shuffle the orders. These joins avoid that shuffle as long as
    the set of updates is small.
    """
    row = struct(*EXPORT_SCHEMAS["shop_orders"].names)
    latest_records = first_per_key(
        records, ["order_id"], [desc(name) for name in DELIVERY_ORDER]
    )
    updates = materialize(latest_records.select("order_id", row.alias("new")))
    existing = orders.select("order_id", row.alias("old")).join(
        updates, "order_id", "left"
    )
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        union_by_name([existing, find_unmatched_rows(updates, orders, ["order_id"])])
        .select(coalesce(new, old).alias("merged"), outcome.alias("outcome"))
        .select("merged.*", "outcome")
    )


def merge_order_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the delivered order files into the order export, keeping each order's latest version.

    Writes and returns `merged_orders`. Invalid records go to `quarantine_order_updates`.
    """
    folder = output_folder(spark, out_dir)
    records = deliveries.parse_order_records(read_deliveries(spark, data_dir))
    quarantine = record_quarantine_table(spark, f"{folder}/quarantine_order_updates")
    quarantine_commit, merged = run_concurrently(
        spark,
        lambda: quarantine.insert_absent(filter_rejected(records).hint("rebalance")),
        lambda: merge_orders(
            read_export(spark, data_dir, "shop_orders"), filter_valid(records)
        ),
    )
    log.info("order records set aside: %d", quarantine_commit.rows)
    return save_as_table(merged, f"{folder}/merged_orders")


def totals_table(spark: SparkSession, folder: str) -> Table:
    """Return the `order_totals` table, which has one row per order with at least one line."""
    return Table(spark, f"{folder}/order_totals", ORDER_TOTALS_SCHEMA, key=["order_id"])


def refresh_order_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update `order_totals` with late-arriving order lines that are missing from the export.

    The table is built from the export and rebuilt whenever the export's checksum changes. Late
    lines are deduplicated by key and kept in `late_order_lines` until they appear in the export.
    Only the affected orders are recomputed, from their lines rather than their stored totals to
    avoid double counting. Returns the old and new totals of those orders.
    """
    folder = output_folder(spark, out_dir)
    lines = read_export(spark, data_dir, "order_items")
    totals = totals_table(spark, folder)
    export_checksum = _compute_checksum(lines)
    if totals.last_commit().notes.get("export") != export_checksum:
        totals.replace(order_totals(lines), export=export_checksum)

    late_lines = Table(
        spark, f"{folder}/late_order_lines", EXPORT_SCHEMAS["order_items"], LINE_KEY
    )
    records = filter_valid(
        deliveries.parse_typed_records(read_deliveries(spark, data_dir), "order_items")
    )
    delivered_lines = first_per_key(
        records.dropna(subset=LINE_KEY), LINE_KEY, DELIVERY_ORDER
    )
    candidate_lines = union_by_name(
        [late_lines.read(), late_lines.absent(delivered_lines).select(lines.columns)]
    )
    with cached(candidate_lines):
        late_lines.replace(find_unmatched_rows(candidate_lines, lines, LINE_KEY))

    refreshed_totals = materialize(
        _compute_totals_with_late_lines(lines, late_lines.read())
    )
    log.info(
        "order totals changed: %d",
        totals.upsert(totals.differing(refreshed_totals)).rows,
    )
    return refreshed_totals


def _compute_checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum. `xxhash64` skips nulls, so null flags are included."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return str(df.agg(F.sum(row_hash.cast("decimal(38)"))).first()[0])


def _compute_totals_with_late_lines(
    lines: DataFrame, late_lines: DataFrame
) -> DataFrame:
    existing_lines = lines.join(late_lines.select("order_id"), "order_id", "left_semi")
    return (
        union_by_name([existing_lines, late_lines.withColumn("is_late", lit(True))])
        .groupBy("order_id")
        .agg(
            count("is_late").alias("added_lines"),
            sum_amounts(when(isnull("is_late"), col("price"))).alias("old_value"),
            *line_totals(),
        )
    )
