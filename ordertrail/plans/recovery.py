"""Rebuild the exports from the event store, for orders whose original export is lost."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    max_by,
    size,
    when,
)

from ordertrail.events import rules
from ordertrail.folders import output_folder
from ordertrail.functions.money import sum_amounts
from ordertrail.functions.text import non_empty
from ordertrail.operators.frames import count_by, materialize, union_by_name
from ordertrail.operators.ranking import first_per_key
from ordertrail.schemas import EVENT_TYPES, EVENT_TYPE_BY_TIME_COLUMN, LIFECYCLE_TYPES
from ordertrail.session import run_concurrently
from ordertrail.sources.exports import Exports, save_exports
from ordertrail.stores.event_store import read_stored_events

log = logging.getLogger(__name__)


def rebuild_exports_from_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the five exports from the latest stored events and return a summary per order.

    The batch jobs can read `out_dir` afterwards. Fields not stored in events, such as review
    comments, are null. Events with a missing order ID or an unknown type are skipped and counted.
    """
    rejection_rules = {
        "missing_order_id": ~non_empty("order_id"),
        "unknown_type": ~col("event_type").isin(EVENT_TYPES).eqNullSafe(True),
    }
    events = rules.with_payload_fields(read_stored_events(spark, data_dir))
    validated = rules.with_rejection_reason(events, rejection_rules)
    lifecycle_events = rules.filter_valid(validated).filter(
        col("event_type").isin(LIFECYCLE_TYPES)
    )
    reviews = rules.filter_valid(validated).filter(rules.is_review())

    latest_with_items = _get_latest_rows(
        lifecycle_events.filter(size("items") > 0), "order_id"
    )
    line_items, rejection_counts = run_concurrently(
        spark,
        lambda: materialize(latest_with_items.select("order_id", inline("items"))),
        lambda: count_by(rules.filter_rejected(validated), "reason"),
    )
    log.info("documents left out: %s", rejection_counts)

    timestamp_aggs = [
        _latest_value("occurred_at", event_type).alias(time_col)
        for time_col, event_type in EVENT_TYPE_BY_TIME_COLUMN.items()
    ]
    category = F.max("category").alias("product_category_name")
    review_export_cols = {
        "review_creation_date": col("occurred_at"),
        "review_comment": lit(None),
    }
    tables = {
        "shop_orders": lifecycle_events.groupBy("order_id").agg(
            _latest_value("customer_id"), _latest_value("order_status"), *timestamp_aggs
        ),
        "order_items": line_items,
        "shop_customers": _get_latest_rows(
            lifecycle_events.filter(non_empty("customer_id")), "customer_id"
        ),
        "shop_products": line_items.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(category),
        "order_reviews": _get_latest_rows(reviews, "order_id", "review_id").withColumns(
            review_export_cols
        ),
    }
    return _summarize_orders(save_exports(tables, output_folder(spark, out_dir)))


def _get_latest_rows(events: DataFrame, *key_cols: str) -> DataFrame:
    return first_per_key(events, key_cols, [desc("store_seq")])


def _latest_value(col_name: str, event_type: str | None = None) -> Column:
    """Return the value, even if null, from a group's latest event, optionally of a given type."""
    matches_type = col("event_type") == event_type if event_type else lit(True)
    return max_by(col_name, when(matches_type, col("store_seq"))).alias(col_name)


def _summarize_orders(exports: Exports) -> DataFrame:
    line_items = exports["order_items"].select(
        "order_id", "price", lit(True).alias("is_line")
    )
    order_totals = (
        union_by_name([line_items, exports["order_reviews"].select("order_id")])
        .groupBy("order_id")
        .agg(
            count("is_line").alias("line_count"),
            sum_amounts("price").alias("order_value"),
            count_if(isnull("is_line")).alias("review_count"),
        )
    )
    timestamp_renames = {
        time_col: f"{event_type.removeprefix('order_')}_at"
        for time_col, event_type in EVENT_TYPE_BY_TIME_COLUMN.items()
    }
    orders = exports["shop_orders"].withColumnsRenamed(timestamp_renames)
    return (
        orders.join(exports["shop_customers"], "customer_id", "left")
        .join(order_totals, "order_id", "left")
        .fillna(0, ["line_count", "review_count"])
        .select(
            *orders.columns,
            "customer_state",
            "customer_city",
            *order_totals.columns[1:],
        )
    )
