"""Denormalize the exports into one row per order.

All lookups are left equi-joins on id, so rows with an unknown customer or product are preserved.
The customer and product tables grow over time and have no broadcast hint: Spark broadcasts them
while they are small, and otherwise splits partitions skewed by hot customer or product keys.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    sort_array,
    struct,
    when,
)

from ordertrail.functions.money import sum_amounts
from ordertrail.functions.text import compact_key
from ordertrail.sources.exports import read_export


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's `category`, null for an unknown product."""
    categories = products.select(
        "product_id", col("product_category_name").alias("category")
    )
    return lines.join(categories, "product_id", "left")


def with_customer_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_state` and `customer_city`, null for an unknown customer."""
    return orders.join(customers, "customer_id", "left")


def read_orders_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order export and add each customer's state and city."""
    orders = read_export(spark, data_dir, "shop_orders")
    return with_customer_location(
        orders, read_export(spark, data_dir, "shop_customers")
    )


def line_totals() -> list[Column]:
    """Return aggregates for order value, freight and the count of lines with an item id."""
    return [
        sum_amounts("price").alias("order_value"),
        sum_amounts("freight_value").alias("freight_value"),
        count("order_item_id").alias("item_count"),
    ]


def order_totals(lines: DataFrame) -> DataFrame:
    """Compute totals for each order that has line items."""
    return (
        lines.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*line_totals())
    )


def with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's totals, null for an order without line items."""
    return orders.join(order_totals(lines), "order_id", "left")


def enrich_orders(
    exports: Mapping[str, DataFrame], uses_items: bool = False
) -> DataFrame:
    """Enrich orders with customer location, `items`, totals and primary `product_category`.

    `items` is a sorted array of the order's lines and is pruned if not selected. Jobs that select
    it can set `uses_items` to shuffle raw lines, which are smaller than partial arrays and totals.
    """
    orders = exports["shop_orders"]
    item = struct("order_item_id", "product_id", "category", "price", "freight_value")
    join_key = compact_key(col("order_id"))
    keyed_lines = (
        exports["order_items"]
        .filter(col("order_id").isNotNull())
        .withColumn("order_key", join_key)
    )
    lines = with_category(keyed_lines, exports["shop_products"])
    order_aggregates = (
        (lines.repartition("order_key") if uses_items else lines)
        .groupBy("order_key")
        .agg(
            sort_array(collect_list(item)).alias("items"),
            *line_totals(),
            _primary_category().alias("product_category"),
        )
    )
    return (
        with_customer_location(orders, exports["shop_customers"])
        .join(order_aggregates, join_key == col("order_key"), "left")
        .select(
            *orders.columns,
            "customer_state",
            "customer_city",
            *order_aggregates.columns[1:],
        )
    )


def _primary_category() -> Column:
    """Return the first non-null category, ordered by `order_item_id` with nulls last."""
    sort_key = struct(isnull("order_item_id"), "order_item_id", "category")
    return F.min(when(col("category").isNotNull(), sort_key))["category"]
