"""Product recommendations from association rules.

A product's score for a customer is its popularity (the share of all customers who bought it) plus
the confidence of every rule "A -> product" whose antecedent A the customer bought. If no rule
applies, only popularity counts. The top recommendations are therefore always rule consequents or
the most popular products, so the rest of the catalogue does not need to be scored.
"""

import logging
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ordertrail.defaults import HOLDOUT_START
from ordertrail.functions.times import timestamp_literal
from ordertrail.operators.frames import (
    count_by,
    materialize,
    materialize_all,
    rows_of,
    union_by_name,
)
from ordertrail.operators.ranking import top_per_key
from ordertrail.operators.sequence import number_rows, repeat_rows
from ordertrail.reports.baskets import OrderBaskets
from ordertrail.schemas import PURCHASE_TIME
from ordertrail.sources.exports import read_export

log = logging.getLogger(__name__)

# Added to the antecedent's order count, so a rule seen in 2 of 2 orders has confidence below 1.
_SMOOTHING_ORDERS = 5

_BROADCAST_RANKS = 10_000

_CANDIDATES_PER_TASK = 250_000

_PURCHASE_KEY = ["customer_id", "product_id"]


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HOLDOUT_START,
    limit: int = 5,
    min_shared_orders: int = 2,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Recommend `limit` products to each customer, based on purchases before `cutoff`.

    A rule must reach `min_confidence`, and its products must co-occur in `min_shared_orders`.
    Logs the hit count (purchases from `cutoff` on) for both the rules and a popularity baseline.
    """
    lines = materialize(
        read_export(spark, data_dir, "order_items")
        .join(read_export(spark, data_dir, "shop_orders"), "order_id")
        .select(
            "order_id",
            *_PURCHASE_KEY,
            (col(PURCHASE_TIME) < timestamp_literal(cutoff)).alias("is_past"),
        )
        .dropna()
    )
    # Score the baseline in the same pass, using only the candidates selected by popularity.
    method_scores = rows_of(
        [
            {"method": "rules", "score": col("popularity") + zeroifnull("evidence")},
            {"method": "baseline", "score": when(col("is_popular"), col("popularity"))},
        ]
    )
    train_df = lines.filter("is_past")
    rules = _association_rules(train_df, min_shared_orders).filter(
        col("confidence") >= min_confidence
    )
    scores = (
        _candidates(train_df, rules, limit)
        .select(*_PURCHASE_KEY, method_scores)
        .dropna()
    )
    order_by = [desc("score"), "product_id"]
    top_k = materialize(
        top_per_key(
            scores, ["customer_id", "method"], order_by, limit, "suggestion_rank"
        )
    )
    hits = count_by(
        top_k.join(lines.filter(~col("is_past")), _PURCHASE_KEY, "left_semi"), "method"
    )
    log.info(
        "hits: %d, of the baseline: %d", hits.get("rules", 0), hits.get("baseline", 0)
    )
    recommendations = top_k.filter(col("method") == "rules")
    return recommendations.select(
        "customer_id", "suggestion_rank", "product_id", "score"
    )


def _candidates(lines: DataFrame, rules: DataFrame, limit: int) -> DataFrame:
    """Return each customer's unpurchased top-`limit` candidates with their score components."""
    purchases, rules = materialize_all(lines.select(*_PURCHASE_KEY).distinct(), rules)
    # Reading the ranking to this depth leaves `limit` products after excluding past purchases.
    depths = materialize(
        purchases.groupBy("customer_id").agg((count("*") + limit).alias("depth"))
    )
    num_customers, total_depth = depths.agg(
        count("*"), zeroifnull(F.sum("depth"))
    ).first()
    ranking = _popularity_ranking(purchases, num_customers)

    # Nearly every customer needs the top ranks, so broadcast those to avoid a shuffle.
    customer_ranks = repeat_rows(depths, "depth", "rank")
    is_top = col("rank") <= _BROADCAST_RANKS
    top_ranked = customer_ranks.filter(is_top).join(
        broadcast(ranking.filter(is_top)), "rank"
    )
    popular = top_ranked.unionByName(
        customer_ranks.filter(~is_top).join(ranking, "rank")
    )
    # A rule applies once for each customer who bought its antecedent.
    antecedents = rules.select(col("given").alias("product_id")).join(
        ranking, "product_id"
    )
    (rules_per_customer,) = antecedents.agg(zeroifnull(F.sum("popularity"))).first()
    num_partitions = ceil(
        (2 * total_depth + rules_per_customer * num_customers) / _CANDIDATES_PER_TASK
    )
    num_partitions = max(
        num_partitions, lines.sparkSession.sparkContext.defaultParallelism
    )
    rules = rules.join(ranking.drop("rank"), "product_id")
    related = purchases.toDF("customer_id", "given").join(rules, "given")
    return (
        union_by_name([popular, related, purchases.withColumn("owned", lit(True))])
        # Repartition first: map-side aggregation would hold a task's entire fan-out in memory.
        .repartition(num_partitions, *_PURCHASE_KEY)
        .groupBy(*_PURCHASE_KEY)
        .agg(
            count("owned").alias("owned"),
            (count("rank") > 0).alias("is_popular"),
            F.max("popularity").alias("popularity"),
            # Decimal sums are independent of row order, which keeps the ranks deterministic.
            F.sum(col("confidence").cast("decimal(8, 7)")).alias("evidence"),
        )
        .filter(col("owned") == 0)
    )


def _popularity_ranking(purchases: DataFrame, num_customers: int) -> DataFrame:
    buyer_counts = purchases.groupBy("product_id").count()
    return materialize(
        number_rows(buyer_counts, [desc("count"), "product_id"], "position").select(
            "product_id",
            (col("position") + 1).alias("rank"),
            try_divide("count", lit(num_customers)).alias("popularity"),
        )
    )


def _association_rules(lines: DataFrame, min_shared_orders: int) -> DataFrame:
    directed_rules = rows_of(
        {
            "given": col(f"product_{antecedent}"),
            "product_id": col(f"product_{consequent}"),
            "confidence": col("shared_orders")
            / (col(f"orders_{antecedent}") + _SMOOTHING_ORDERS),
        }
        for antecedent, consequent in (("a", "b"), ("b", "a"))
    )
    return OrderBaskets(lines).pairs(min_shared_orders).select(directed_rules)
