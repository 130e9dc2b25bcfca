"""Customer cohort retention and order history reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between, zeroifnull

from ordertrail.defaults import NOW
from ordertrail.events.enrichment import with_totals
from ordertrail.functions.money import to_cents, from_cents
from ordertrail.functions.text import non_empty
from ordertrail.functions.times import timestamp_literal, month_start, seconds_between
from ordertrail.operators.sequence import in_sequence
from ordertrail.schemas import INT, PURCHASE_TIME
from ordertrail.sources.exports import read_export


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders that have a customer ID and a purchase time, aliased as `placed_at`."""
    return (
        read_export(spark, data_dir, "shop_orders")
        .select("order_id", "customer_id", col(PURCHASE_TIME).alias("placed_at"))
        .filter(non_empty("customer_id") & col("placed_at").isNotNull())
    )


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: str = NOW
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    # Aggregate by customer and month first, so both windows process only monthly rows.
    active_months = (
        read_purchases(spark, data_dir)
        .filter(col("placed_at") <= timestamp_literal(as_of))
        .groupBy("customer_id", month_start("placed_at").alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", months_between("month", "cohort_month").cast(INT))
    )
    cohorts = active_months.groupBy("cohort_month", "months_since").agg(
        count("*").alias("active_customers"), F.sum("count").alias("order_count")
    )
    # All customers in a cohort are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_count",
    ).withColumn("retention", col("active_customers") / col("cohort_size"))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and add time since the previous order and cumulative spend."""
    orders = with_totals(
        read_purchases(spark, data_dir), read_export(spark, data_dir, "order_items")
    ).select(
        "order_id",
        "customer_id",
        "placed_at",
        "order_value",
        zeroifnull(to_cents("order_value")).alias("cents"),
    )
    history = in_sequence(
        orders,
        "customer_id",
        ["placed_at", "order_id"],
        previous=["placed_at"],
        running=["cents"],
    )
    return history.select(
        "order_id",
        "customer_id",
        "placed_at",
        col("position").alias("order_no"),
        seconds_between("previous_placed_at", "placed_at").alias(
            "seconds_since_previous"
        ),
        "order_value",
        from_cents("running_cents").alias("spend_to_date"),
    )
