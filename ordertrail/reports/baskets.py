"""Market basket analysis. A product counts once per order, regardless of quantity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest

from ordertrail.operators.components import connected_components
from ordertrail.operators.frames import materialize
from ordertrail.operators.pairs import Baskets
from ordertrail.schemas import DOUBLE
from ordertrail.sources.exports import read_export


class OrderBaskets:
    """The distinct products in each order, computed once from order lines."""

    def __init__(self, lines: DataFrame):
        order_products = lines.select("order_id", "product_id").dropna()
        self._baskets = Baskets(order_products.toDF("basket", "item"))
        # Materialize because Spark cannot split a skewed join that directly follows an aggregation.
        self.product_orders = materialize(
            self._baskets.item_counts().toDF("product_id", "orders")
        )

    def order_count(self) -> int:
        """Return the number of orders."""
        return self._baskets.count()

    def pairs(self, min_shared_orders: int) -> DataFrame:
        """Return frequent product pairs with their shared and per-product order counts."""
        return (
            self._baskets.frequent_pairs(min_shared_orders)
            .toDF("product_a", "product_b", "shared_orders")
            .join(self.product_orders.toDF("product_a", "orders_a"), "product_a")
            .join(self.product_orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "shared_orders", "orders_a", "orders_b")
        )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_shared_orders: int = 3
) -> DataFrame:
    """Return pairs of products that are frequently bought together, with their lift."""
    baskets = OrderBaskets(read_export(spark, data_dir, "order_items"))
    observed = col("shared_orders").cast(DOUBLE) * baskets.order_count()
    expected = col("orders_a").cast(DOUBLE) * col("orders_b")
    return baskets.pairs(min_shared_orders).withColumn("lift", observed / expected)


def product_bundle_groups(
    spark: SparkSession,
    data_dir: str,
    min_shared_orders: int = 2,
    min_percent: float = 2.0,
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products share an edge if their shared orders reach both `min_shared_orders` and
    `min_percent` of each product's orders. The group ID is the smallest product ID in the group.
    """
    baskets = OrderBaskets(read_export(spark, data_dir, "order_items"))
    meets_min_percent = (
        col("shared_orders") * 100 >= greatest("orders_a", "orders_b") * min_percent
    )
    pairs = baskets.pairs(min_shared_orders).filter(meets_min_percent)
    edges = materialize(pairs.select("product_a", "product_b").toDF("a", "b"))

    members = materialize(connected_components(edges).toDF("product_id", "component"))
    groups = materialize(
        members.groupBy("component").agg(
            F.min("product_id").alias("group_id"), count("*").alias("group_size")
        )
    )
    endpoints = edges.select(explode(array("a", "b")).alias("product_id"))
    degrees = endpoints.groupBy("product_id").agg(count("*").alias("link_count"))
    connected_products = members.join(groups, "component").join(degrees, "product_id")
    return (
        baskets.product_orders.join(connected_products, "product_id", "left")
        .withColumn("group_id", coalesce("group_id", "product_id"))
        .select("product_id", "group_id", "group_size", "link_count")
        .fillna({"group_size": 1, "link_count": 0})
    )
