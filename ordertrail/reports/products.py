"""Sales and review reports by product and category. Unknown products have a null category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    to_date,
    try_divide,
    unix_date,
)

from ordertrail.defaults import NOW
from ordertrail.events.enrichment import with_category
from ordertrail.events.rules import LOW_SCORE_THRESHOLD, has_valid_score
from ordertrail.functions.money import from_cents, sum_cents
from ordertrail.functions.times import timestamp_literal
from ordertrail.operators.frames import checkpoint
from ordertrail.operators.ranking import top_per_large_group
from ordertrail.schemas import PURCHASE_TIME
from ordertrail.sources.exports import read_export


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, reviewed and low-score order counts and the mean score per category.

    Each order counts once per category, and its score is the mean of its distinct reviews.
    """
    order_scores = (
        read_export(spark, data_dir, "order_reviews")
        .filter(has_valid_score())
        .select("order_id", "review_id", "review_score")
        .distinct()
        .groupBy("order_id")
        .agg(avg("review_score").alias("score"))
    )
    order_items = read_export(spark, data_dir, "order_items").filter(
        col("order_id").isNotNull()
    )
    return (
        with_category(order_items, read_export(spark, data_dir, "shop_products"))
        .select("order_id", "category")
        .distinct()
        .join(order_scores, "order_id", "left")
        .groupBy("category")
        .agg(
            count("*").alias("order_count"),
            count("score").alias("reviewed_orders"),
            count_if(col("score") <= LOW_SCORE_THRESHOLD).alias("low_orders"),
            avg("score").alias("avg_score"),
        )
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each category's top `limit` products by revenue, with their share of its revenue."""
    product_sales = (
        read_export(spark, data_dir, "order_items")
        .filter(col("product_id").isNotNull() & col("price").isNotNull())
        .groupBy("product_id")
        .agg(count("*").alias("units_sold"), sum_cents("price").alias("cents"))
    )
    sales = checkpoint(
        with_category(product_sales, read_export(spark, data_dir, "shop_products"))
    )
    totals = sales.groupBy(col("category").alias("of")).agg(
        F.sum("cents").alias("total")
    )
    rank_order = [desc("cents"), "product_id"]
    return (
        top_per_large_group(sales, ["category"], rank_order, limit, "product_rank")
        .join(totals, col("category").eqNullSafe(col("of")))
        .select(
            "category",
            "product_rank",
            "product_id",
            "units_sold",
            from_cents("cents").alias("revenue"),
            try_divide("cents", "total").alias("category_share"),
        )
    )


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, as_of: str = NOW
) -> DataFrame:
    """Compute daily revenue per category, with rolling 7-day, 28-day and cumulative totals."""
    order_dates = (
        read_export(spark, data_dir, "shop_orders")
        .filter(col(PURCHASE_TIME) <= timestamp_literal(as_of))
        .select("order_id", to_date(PURCHASE_TIME).alias("order_date"))
    )
    order_items = read_export(spark, data_dir, "order_items").filter(
        col("price").isNotNull()
    )
    daily_sales = (
        with_category(
            order_items.join(order_dates, "order_id"),
            read_export(spark, data_dir, "shop_products"),
        )
        .groupBy("category", "order_date")
        .agg(count("*").alias("units_sold"), sum_cents("price").alias("cents"))
    )
    # Sales are pre-aggregated, so each window partition has only one row per day.
    category_window = Window.partitionBy("category").orderBy(unix_date("order_date"))
    frame_starts = {
        "revenue_7d": -6,
        "revenue_28d": -27,
        "revenue_to_date": Window.unboundedPreceding,
    }
    return daily_sales.select(
        "category",
        "order_date",
        "units_sold",
        from_cents("cents").alias("revenue"),
        *[
            from_cents(
                F.sum("cents").over(category_window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ],
    )
