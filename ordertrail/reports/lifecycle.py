"""Order lifecycle reports: funnel, stage durations, backlog and review scores by delivery time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from ordertrail.defaults import EXPORT_DATE, NOW
from ordertrail.events.enrichment import read_orders_with_location
from ordertrail.events.rules import LOW_SCORE_THRESHOLD, has_valid_score
from ordertrail.functions.text import non_empty
from ordertrail.functions.times import (
    MICROS_PER_HOUR,
    timestamp_literal,
    micros_between,
    month_start,
)
from ordertrail.operators.frames import rows_of
from ordertrail.operators.percentiles import exact_percentiles
from ordertrail.schemas import (
    APPROVAL_TIME,
    APPROVED,
    DELIVERED,
    DELIVERY_TIME,
    PLACED,
    PURCHASE_TIME,
    REVIEWED,
    SHIPPED,
    SHIPPING_TIME,
)
from ordertrail.sources.exports import read_export
from ordertrail.stores.event_store import read_stored_events

STAGES = {
    "approval": (PURCHASE_TIME, APPROVAL_TIME),
    "handling": (APPROVAL_TIME, SHIPPING_TIME),
    "transit": (SHIPPING_TIME, DELIVERY_TIME),
    "total": (PURCHASE_TIME, DELIVERY_TIME),
}

# Orders with these statuses will never be delivered.
CLOSED_STATUSES = ["canceled", "out_of_stock"]

# Longer delivery times are capped at this value.
MAX_DELIVERY_DAYS = 60


def order_funnel_by_month(
    spark: SparkSession, data_dir: str, as_of: str = NOW
) -> DataFrame:
    """Count placed, approved, shipped, delivered and reviewed orders by month of placement."""
    steps = {
        "approved": APPROVED,
        "shipped": SHIPPED,
        "delivered": DELIVERED,
        "reviewed": REVIEWED,
    }
    event_type = col("event_type")
    orders = (
        read_stored_events(spark, data_dir)
        .filter(
            non_empty("payload.order_id")
            & (col("occurred_at") <= timestamp_literal(as_of))
        )
        .groupBy("payload.order_id")
        .agg(
            F.min(when(event_type == PLACED, col("occurred_at"))).alias("placed_at"),
            *[
                bool_or(event_type == step_type).alias(step)
                for step, step_type in steps.items()
            ],
        )
    )
    return (
        orders.filter(col("placed_at").isNotNull())
        .groupBy(month_start("placed_at").alias("order_month"))
        .agg(
            count("*").alias("placed"),
            *[count_if(step).alias(step) for step in steps],
            count_if(col("approved") & col("shipped") & col("delivered")).alias(
                "complete"
            ),
        )
        .withColumn("delivered_share", col("delivered") / col("placed"))
    )


def stage_durations_by_state(
    spark: SparkSession, data_dir: str, as_of: str = NOW
) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration in hours per state and stage.

    Stages that have a negative duration or end after `as_of` are excluded.
    """
    stages = rows_of(
        {"stage": stage, "micros": micros_between(start, end), "ended_at": col(end)}
        for stage, (start, end) in STAGES.items()
    )
    durations = (
        read_orders_with_location(spark, data_dir)
        .select("customer_state", stages)
        .filter((col("micros") >= 0) & (col("ended_at") <= timestamp_literal(as_of)))
        .select(
            "customer_state", "stage", (col("micros") / MICROS_PER_HOUR).alias("hours")
        )
    )
    summary = exact_percentiles(
        durations,
        ["customer_state", "stage"],
        "hours",
        {"median_hours": 50, "p90_hours": 90},
    )
    return summary.withColumnsRenamed({"count": "order_count", "mean": "avg_hours"})


def daily_open_order_backlog(
    spark: SparkSession, data_dir: str, before: str = EXPORT_DATE
) -> DataFrame:
    """Count placed, delivered and end-of-day open orders per state and day, up to `before`."""
    purchased_at = col(PURCHASE_TIME)
    delivered_at = col(DELIVERY_TIME)
    cutoff = timestamp_literal(before)
    is_excluded = col("order_status").isin(CLOSED_STATUSES) | (
        delivered_at < purchased_at
    )
    backlog_changes = rows_of(
        [
            {"time": purchased_at, "placed": 1, "delivered": 0},
            {"time": delivered_at, "placed": 0, "delivered": 1},
        ]
    )
    active_days = (
        read_orders_with_location(spark, data_dir)
        .filter((purchased_at < cutoff) & ~is_excluded.eqNullSafe(True))
        .select("customer_state", backlog_changes)
        .filter(col("time") < cutoff)
        .groupBy("customer_state", to_date("time").alias("day"))
        .agg(F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered"))
    )
    # Window partitions have one row per active day. Forward-fill the backlog over inactive days.
    state_window = Window.partitionBy("customer_state").orderBy("day")
    range_end = coalesce(lead("day").over(state_window), to_date(cutoff))
    filled_days = active_days.withColumns(
        {
            "open_orders": F.sum(col("placed") - col("delivered")).over(state_window),
            "days": sequence("day", greatest("day", date_sub(range_end, 1))),
        }
    ).withColumn("backlog_date", explode("days"))
    is_active = col("backlog_date") == col("day")
    return filled_days.select(
        "customer_state",
        "backlog_date",
        when(is_active, col("placed")).otherwise(0).alias("placed"),
        when(is_active, col("delivered")).otherwise(0).alias("delivered"),
        "open_orders",
    )


def review_score_by_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean score and low-score share by days to delivery, from each order's latest review.

    `delivery_days` is null for orders that had not been delivered by the review date.
    """
    recency_key = struct("review_creation_date", -col("review_score"))
    latest_reviews = (
        read_export(spark, data_dir, "order_reviews")
        .filter(has_valid_score() & col("review_creation_date").isNotNull())
        .groupBy("order_id")
        .agg(
            to_date(F.max("review_creation_date")).alias("review_date"),
            max_by("review_score", recency_key).alias("score"),
        )
    )
    purchased_at = col(PURCHASE_TIME)
    delivered_at = col(DELIVERY_TIME)
    days = least(datediff(delivered_at, purchased_at), lit(MAX_DELIVERY_DAYS))
    return (
        read_export(spark, data_dir, "shop_orders")
        .filter(
            purchased_at.isNotNull()
            & (delivered_at.isNull() | (delivered_at >= purchased_at))
        )
        .join(latest_reviews, "order_id")
        .groupBy(
            when(to_date(delivered_at) <= col("review_date"), days).alias(
                "delivery_days"
            )
        )
        .agg(
            count("*").alias("order_count"),
            avg("score").alias("avg_score"),
            (count_if(col("score") <= LOW_SCORE_THRESHOLD) / count("*")).alias(
                "low_share"
            ),
        )
    )
