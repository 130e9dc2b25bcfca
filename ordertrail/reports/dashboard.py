"""Dashboard metrics.

Each report reads the fact tables if they exist in `data_dir`, and otherwise derives the facts from
the stored events there. Stream events describe the same orders as batch events, so reports on
event facts filter to a single `source`.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    grouping,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ordertrail.events.facts import EVENT_FACTS, ITEM_FACTS, REVIEW_FACTS
from ordertrail.events.rules import MAX_SCORE, MIN_SCORE
from ordertrail.folders import output_folder
from ordertrail.functions.money import from_cents, mean_amount, sum_amounts, sum_cents
from ordertrail.functions.times import month_start, week_start
from ordertrail.operators.frames import checkpoint, combine_aggregates, rows_of
from ordertrail.operators.sequence import number_rows
from ordertrail.schemas import BATCH, INT, PLACED
from ordertrail.stores.table import save_as_table


def order_metrics() -> list[Column]:
    """Return aggregates over event facts: average order value, state count and order count."""
    is_placed = col("event_type") == PLACED
    return [
        mean_amount(when(is_placed, col("order_value"))).alias("avg_order_value"),
        count_distinct("customer_state").alias("total_states"),
        count_distinct(when(is_placed, col("order_id"))).alias("total_orders"),
    ]


def revenue_metric() -> Column:
    """Return the total revenue aggregate over item facts, excluding freight."""
    return sum_amounts("price").alias("total_revenue")


def dashboard_headline_kpis(
    spark: SparkSession, data_dir: str, source: str = BATCH
) -> DataFrame:
    """Return one row with total revenue, average order value, state count and order count."""
    events = EVENT_FACTS.read(spark, data_dir).filter(col("source") == source)
    items = ITEM_FACTS.read(spark, data_dir)
    return combine_aggregates(items.agg(revenue_metric()), events.agg(*order_metrics()))


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category, ranked by revenue. Uncategorized items form one unranked row."""
    sales = (
        ITEM_FACTS.read(spark, data_dir)
        .groupBy("category")
        .agg(
            count("*").alias("items_sold"),
            count_distinct("order_id").alias("order_count"),
            sum_cents("price").alias("cents"),
            from_cents(sum_cents("freight_value")).alias("freight"),
        )
        .withColumn("unranked", isnull("category"))
    )
    ranked = number_rows(sales, ["unranked", desc("cents"), "category"], "position")
    return ranked.select(
        "category",
        "items_sold",
        "order_count",
        from_cents("cents").alias("revenue"),
        "freight",
        try_divide("cents", ranked.agg(F.sum("cents")).scalar()).alias("revenue_share"),
        when(~col("unranked"), col("position") + 1).cast(INT).alias("revenue_rank"),
    )


def weekly_orders_peak(
    spark: SparkSession, data_dir: str, source: str = BATCH
) -> DataFrame:
    """Return order counts per calendar week, with week-over-week change and a peak week flag."""
    weekly_counts = checkpoint(
        _read_placed_orders(spark, data_dir, source)
        .filter(col("occurred_at").isNotNull())
        .groupBy(week_start("occurred_at").alias("week_start"))
        .agg(count_distinct("order_id").alias("order_count"))
    )
    previous_week_counts = weekly_counts.select(
        date_add("week_start", 7).alias("week_start"),
        col("order_count").alias("before"),
    )
    peak_week = weekly_counts.agg(
        min_by("week_start", struct(-col("order_count"), "week_start"))
    ).scalar()
    return weekly_counts.join(previous_week_counts, "week_start", "left").select(
        "week_start",
        "order_count",
        (col("order_count") - zeroifnull("before")).alias("order_change"),
        (col("week_start") == peak_week).alias("is_peak"),
    )


def state_order_summary(
    spark: SparkSession, data_dir: str, source: str = BATCH
) -> DataFrame:
    """Summarize each state: orders, customers, average value and freight, top city by orders."""
    metrics = {
        "order_count": count_distinct("order_id"),
        "customer_count": count_distinct("customer_id"),
        "avg_order_value": mean_amount("order_value"),
        "avg_freight": mean_amount("freight_value"),
    }
    location_columns = ["customer_state", "customer_city"]
    states_and_cities = (
        _read_placed_orders(spark, data_dir, source)
        .groupingSets([["customer_state"], location_columns], *location_columns)
        .agg(
            (grouping("customer_city") == 1).alias("whole_state"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    city = struct(
        col("customer_city").alias("top_city"),
        col("order_count").alias("top_city_orders"),
    )
    most_orders_first = struct(-col("order_count"), "customer_city")
    city_sort_key = when(isnotnull("customer_city"), most_orders_first)
    return (
        states_and_cities.groupBy("customer_state")
        .agg(
            max_by(struct(*metrics), "whole_state").alias("state"),
            min_by(city, city_sort_key).alias("city"),
        )
        .select("customer_state", "state.*", "city.*")
    )


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, count per score and average score for each month."""
    score_counts = [
        count_if(col("review_score") == score).alias(f"score_{score}")
        for score in range(MIN_SCORE, MAX_SCORE + 1)
    ]
    return (
        REVIEW_FACTS.read(spark, data_dir)
        .groupBy(month_start("occurred_at").alias("review_month"))
        .agg(
            count("*").alias("review_count"),
            *score_counts,
            avg("review_score").alias("avg_score"),
        )
    )


def dashboard_revenue_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate sales for every combination of the dashboard's month, state and category filters.

    Overwrites and returns the `revenue_cube` table. The `all_*` flags distinguish a rolled-up
    dimension from one whose value is null.
    """
    rollup_flags = {
        "order_month": "all_months",
        "customer_state": "all_states",
        "category": "all_categories",
    }
    grouping_sets = rows_of(
        dict(zip(rollup_flags.values(), mask))
        | {
            name: when(~lit(is_rolled_up), col(name))
            for name, is_rolled_up in zip(rollup_flags, mask)
        }
        for mask in product([False, True], repeat=len(rollup_flags))
    )
    group_columns = [*rollup_flags.values(), *rollup_flags]
    # `cube` would shuffle every order eight times to count distinct orders per cell. Repartitioning
    # the subtotals by `order_id` first lets each order be deduplicated within its partition.
    cube = (
        ITEM_FACTS.read(spark, data_dir)
        .withColumn("order_month", month_start("occurred_at"))
        .groupBy("order_id", *rollup_flags)
        .agg(count("*").alias("items"), sum_cents("price").alias("cents"))
        .repartition("order_id")
        .select("order_id", "items", "cents", grouping_sets)
        .groupBy("order_id", *group_columns)
        .agg(F.sum("items").alias("items"), F.sum("cents").alias("cents"))
        .groupBy(*group_columns)
        .agg(
            F.sum("items").alias("items_sold"),
            count("*").alias("order_count"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )
    return save_as_table(cube, f"{output_folder(spark, out_dir)}/revenue_cube")


def _read_placed_orders(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    events = EVENT_FACTS.read(spark, data_dir)
    return events.filter((col("event_type") == PLACED) & (col("source") == source))
