"""Approximate metrics from bounded-size sketches, which tasks merge instead of shuffling rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ordertrail.events.enrichment import order_totals, read_orders_with_location
from ordertrail.folders import output_folder
from ordertrail.functions.times import month_start
from ordertrail.operators.frames import rows_of, union_by_name
from ordertrail.schemas import PURCHASE_TIME
from ordertrail.sources.exports import read_export
from ordertrail.stores.table import save_as_table

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# With this many counters, the error in a product's unit count is below 0.01% of total units.
_TRACKED_PRODUCTS = 40_000
_MERGE_TASKS = 256
_SLOTS_PER_FILLER = 8


def customer_metrics() -> list[Column]:
    """Return order and approximate customer count aggregates for any `customer_sketches` rows."""
    return [
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    ]


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buying customers per state and month; a null dimension marks a rollup.

    Saves a HyperLogLog sketch per state and month to the `customer_sketches` table.
    """
    group_columns = ["customer_state", "order_month"]
    sketches = (
        read_orders_with_location(spark, data_dir)
        .filter(col("customer_state").isNotNull() & col(PURCHASE_TIME).isNotNull())
        .withColumn("order_month", month_start(PURCHASE_TIME))
        .groupBy(*group_columns)
        .agg(
            count("*").alias("order_count"),
            # Hash the ID because the sketch would ignore an empty string.
            hll_sketch_agg(xxhash64("customer_id"), _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    saved_sketches = save_as_table(
        sketches, f"{output_folder(spark, out_dir)}/customer_sketches"
    )
    return saved_sketches.cube(*group_columns).agg(*customer_metrics())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the non-negative order values in each state."""
    totals = order_totals(read_export(spark, data_dir, "order_items"))
    fractions = [percent / 100 for percent in PERCENTILES]
    percentile_rows = rows_of(
        {"percentile_no": percent, "approx_value": col("estimates")[index]}
        for index, percent in enumerate(PERCENTILES)
    )
    return (
        read_orders_with_location(spark, data_dir)
        .join(totals.filter(col("order_value") >= 0), "order_id")
        .groupBy("customer_state")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("order_value", fractions, _RANK_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", percentile_rows)
        .select("customer_state", "percentile_no", "order_count", "approx_value")
    )


def approx_best_selling_products(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Estimate the top `limit` products by units sold using a frequent-items sketch."""
    lines = read_export(spark, data_dir, "order_items")
    return rank_best_sellers(lines.filter(col("product_id").isNotNull()), limit)


def rank_best_sellers(
    lines: DataFrame, limit: int, tracked: int = _TRACKED_PRODUCTS
) -> DataFrame:
    """Rank the most frequent values of `product_id` with at most `tracked` counters per task.

    The sketch evicts products that are not heavy hitters, so its result is padded with up to
    `limit` arbitrary products. Only these candidates, at most twice `limit`, are broadcast and
    counted.
    """
    hash_buckets = lines.groupBy(
        pmod(xxhash64("product_id"), lit(_SLOTS_PER_FILLER * limit))
    )
    padding = (
        hash_buckets.agg(F.min("product_id").alias("item")).orderBy("item").limit(limit)
    )
    candidates = (
        union_by_name([_estimate_frequent_products(lines, limit, tracked), padding])
        .select("item")
        .distinct()
    )
    # Non-candidate products fall into a single group with a null `item`.
    joined = lines.join(broadcast(candidates), col("product_id") == col("item"), "left")
    ranking_entry = when(isnotnull("item"), struct(-col("count"), "item", "count"))
    summary = (
        joined.groupBy("item")
        .count()
        .agg(
            F.slice(sort_array(collect_list(ranking_entry)), 1, limit).alias("top"),
            F.sum("count").alias("total_units"),
        )
    )
    return summary.select(posexplode("top"), "total_units").select(
        col("col.item").alias("product_id"),
        (col("pos") + 1).alias("sales_rank"),
        col("col.count").alias("approx_units"),
        "total_units",
    )


def _estimate_frequent_products(
    lines: DataFrame, limit: int, tracked: int
) -> DataFrame:
    # Merge sketches in two stages, so that no task receives one from every input partition.
    return (
        lines.groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(expr(f"approx_top_k_accumulate(product_id, {tracked:d})").alias("sketch"))
        # Group by a constant so empty input yields no rows. Spark fails to combine zero sketches.
        .groupBy(lit("all"))
        .agg(expr(f"approx_top_k_combine(sketch, {tracked:d})").alias("sketch"))
        .select(inline(expr(f"approx_top_k_estimate(sketch, {limit:d})")))
    )
