"""Tests that evaluate the models on holdout orders."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import mean, median

import numpy as np
import pytest

from ordertrail.definitions import expand_sql
from ordertrail.learning.forecast import fit_trend, forecast_weekly_orders
from ordertrail.learning.order_models import predict_delivery_days, predict_low_review
from ordertrail.learning.recommendations import recommend_products
from ordertrail.learning.segments import Segmentation, customer_segments
from tests import odd_shop
from tests.comparison import assert_same_rows, collect_as_dict, rows, query_duckdb
from tests.shop import make_customer, day, order, make_review

pytestmark = pytest.mark.concurrent

OUTCOMES_SQL = """
SELECT
    order_id,
    order_purchase_timestamp >= TIMESTAMP '2024-07-01' AS is_held_out,
    epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400e6 AS days,
    if(days BETWEEN 0 AND 180, days, NULL) AS actual_days,
    is_low
FROM shop_orders
LEFT JOIN (
    SELECT order_id, min(review_score) <= 2 AS is_low
    FROM order_reviews
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY order_id
) USING (order_id)
"""

CUSTOMER_FEATURES_SQL = expand_sql("""
SELECT
    customer_id,
    DATE '2025-01-01' - max(order_purchase_timestamp)::DATE AS recency_days,
    count(*) AS order_count,
    round(coalesce(sum(order_value), 0), 2) AS spend
FROM shop_orders
LEFT JOIN {{order_totals}} USING (order_id)
WHERE customer_id <> '' AND order_purchase_timestamp < TIMESTAMP '2025-01-01'
GROUP BY customer_id
""")

PURCHASES_SQL = """
SELECT DISTINCT customer_id, product_id, order_purchase_timestamp < '2024-07-01' AS is_past
FROM shop_orders
JOIN order_items USING (order_id)
WHERE customer_id NOTNULL AND product_id NOTNULL AND order_purchase_timestamp NOTNULL
"""

FORECAST_WEEKS_SQL = """
SELECT
    customer_state,
    week_start,
    count(*) FILTER (date_trunc('week', order_purchase_timestamp) = week_start) AS actual_orders
FROM (SELECT *, DATE '2024-11-04' + 7 * unnest(range(8))::INTEGER AS week_start FROM shop_orders)
JOIN shop_customers USING (customer_id)
WHERE customer_state NOTNULL
GROUP BY customer_state, week_start
HAVING min(order_purchase_timestamp) < '2024-11-04'
"""

parametrize_data_sets = pytest.mark.parametrize("data_set", ["large", "odd", "empty"])


def held_out(data_dir, label_col):
    return query_duckdb(
        data_dir,
        f"SELECT order_id, {label_col} FROM ({OUTCOMES_SQL}) WHERE is_held_out",
    )


@parametrize_data_sets
def test_delivery_time_model_beats_median_baseline(spark, data_sets, data_set):
    data_dir = data_sets[data_set]
    result = rows(predict_delivery_days(spark, data_dir))
    assert_same_rows(result, held_out(data_dir, "actual_days"))
    assert all(0 <= row["predicted_days"] < math.inf for row in result)
    if data_set == "large":
        query = f"SELECT days FROM ({OUTCOMES_SQL}) WHERE NOT is_held_out AND actual_days NOTNULL"
        median_days = median(row["days"] for row in query_duckdb(data_dir, query))
        labeled = [row for row in result if row["actual_days"] is not None]
        mae = mean(abs(row["predicted_days"] - row["actual_days"]) for row in labeled)
        assert mae <= 0.85 * mean(
            abs(median_days - row["actual_days"]) for row in labeled
        )


@parametrize_data_sets
def test_low_review_model_meets_auc_threshold(spark, data_sets, data_set):
    result = rows(predict_low_review(spark, data_sets[data_set]))
    assert_same_rows(result, held_out(data_sets[data_set], "is_low"))
    assert all(0 <= row["low_probability"] <= 1 for row in result)
    if data_set == "large":
        positive_scores, negative_scores = (
            np.array(
                [row["low_probability"] for row in result if row["is_low"] is label]
            )
            for label in (True, False)
        )
        assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.75


@pytest.mark.parametrize(
    ("job", "prediction", "change"),
    [
        (predict_low_review, "low_probability", {"score": 1}),
        (predict_delivery_days, "predicted_days", {"days": 50, "status": "lost"}),
    ],
)
def test_predictions_have_no_target_leakage(spark, make_data, job, prediction, change):
    def predict(score=5, days=3, status="delivered"):
        holdout_order = order("probe", "c1", [day(300), *[day(300 + days)] * 3], status)
        tables = odd_shop.TABLES | {
            "shop_orders": [*odd_shop.ORDERS, holdout_order],
            "order_reviews": [
                *odd_shop.REVIEWS,
                make_review("r", "probe", score, day(360)),
            ],
        }
        return collect_as_dict(job(spark, make_data(**tables)), "order_id", prediction)

    assert predict(**change) == pytest.approx(predict())


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_best_kmeans_cost(points, n_init=10):
    rng, costs = np.random.default_rng(5), []
    for _ in range(n_init):
        distances = ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2).sum(
            axis=2
        )
        for _ in range(40):
            distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@parametrize_data_sets
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, data_sets, folder, data_set
):
    segmented = customer_segments(spark, data_sets[data_set], folder)
    result = rows(segmented)
    assert_same_rows(result, query_duckdb(data_sets[data_set], CUSTOMER_FEATURES_SQL))
    saved_model = Segmentation.load(spark, folder)
    assert_same_rows(rows(saved_model.assign(segmented.drop("segment_no"))), result)
    if data_set == "large":
        recency, order_counts, spend, labels = np.array(
            [list(row.values())[1:] for row in result]
        ).T
        points = np.column_stack(
            [recency, np.log1p(order_counts), np.log1p(spend.clip(0))]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        distances = squared_distances_to_centroids(points, labels)
        assert set(labels) == set(range(5))
        assert (distances.argmin(axis=1) == labels).mean() >= 0.97
        assert distances[
            range(len(labels)), labels.astype(int)
        ].sum() <= 1.1 * compute_best_kmeans_cost(points)


@parametrize_data_sets
def test_forecast_error_is_within_thirty_percent(spark, data_sets, data_set):
    result = rows(forecast_weekly_orders(spark, data_sets[data_set]))
    assert_same_rows(result, query_duckdb(data_sets[data_set], FORECAST_WEEKS_SQL))
    assert all(0 <= row["forecast_orders"] < math.inf for row in result)
    if data_set == "large":
        total_abs_error = sum(
            abs(row["forecast_orders"] - row["actual_orders"]) for row in result
        )
        assert total_abs_error <= 0.3 * sum(row["actual_orders"] for row in result)


def test_forecast_horizon_is_excluded_from_training(spark, make_data):
    weekly_orders = [order(f"o{week}", times=[day(7 * week)]) for week in range(20)]
    spike_orders = [order(f"rush{i}", times=[day(140)]) for i in range(30)]
    data_dir = make_data(
        shop_orders=weekly_orders + spike_orders, shop_customers=[make_customer("c1")]
    )
    forecast = forecast_weekly_orders(spark, data_dir, start="2024-05-20", weeks=1)
    assert [tuple(row) for row in forecast.collect()] == [
        ("AA", date(2024, 5, 20), 30, 1.0)
    ]


def test_state_with_only_old_orders_gets_nonzero_forecast(spark, make_data):
    weekly_orders = [
        order(f"o{week}", times=[day(7 * week)]) for week in range(-100, 20)
    ]
    data_dir = make_data(
        shop_orders=[*weekly_orders, order("old", "c2", [day(-600)])],
        shop_customers=[make_customer("c1"), make_customer("c2", "BB")],
    )
    forecast = forecast_weekly_orders(spark, data_dir, start="2024-05-20", weeks=1)
    by_state = collect_as_dict(forecast, "customer_state", "forecast_orders")
    assert 0 < by_state["BB"] < 0.01 and sum(by_state.values()) == pytest.approx(1)


def test_all_segments_are_populated_when_customers_share_a_grid_cell(spark):
    recency_expr = "int(if(id = 0, 700000, id % 120)) AS recency_days"
    customers = spark.range(500).selectExpr(
        recency_expr, "1 AS order_count", "5d AS spend"
    )
    segmented = Segmentation.learn(customers, segments=5).assign(customers)
    assert {row["segment_no"] for row in rows(segmented)} == set(range(5))


def test_trend_is_robust_to_outlier_week():
    totals = {week: 500 + 4 * week for week in range(-52, 0)} | {-3: 5_000}
    assert fit_trend(totals) == (500, 4)


@parametrize_data_sets
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_sets, data_set
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in query_duckdb(data_sets[data_set], PURCHASES_SQL):
        (train if row["is_past"] else holdout)[row["customer_id"]].add(
            row["product_id"]
        )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_customer = defaultdict(list)
    for row in rows(
        recommend_products(spark, data_sets[data_set]).orderBy("suggestion_rank")
    ):
        recs_by_customer[row["customer_id"]].append(row)

    hits = baseline_hits = 0
    for customer_id, purchased in train.items():
        recs = recs_by_customer.pop(customer_id, [])
        baseline = [
            product
            for product in popular[: len(purchased) + 5]
            if product not in purchased
        ][:5]
        products, scores = {row["product_id"] for row in recs}, [
            row["score"] for row in recs
        ]
        assert [row["suggestion_rank"] for row in recs] == list(
            range(1, len(baseline) + 1)
        )
        assert len(
            {product for product in products - purchased if buyer_counts[product]}
        ) == len(baseline)
        assert scores == sorted(scores, reverse=True)
        hits += len(holdout[customer_id] & products)
        baseline_hits += len(holdout[customer_id].intersection(baseline))
    assert not recs_by_customer
    if data_set == "large":
        assert hits > baseline_hits
