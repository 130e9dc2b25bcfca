"""Tests that compare approximate reports with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from ordertrail.definitions import expand_sql
from ordertrail.plans.maintenance import read_table
from ordertrail.reports import estimates
from tests.comparison import rows, query_duckdb

pytestmark = pytest.mark.concurrent

ORDER_CUSTOMERS_SQL = """
SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_id
FROM shop_orders
JOIN shop_customers USING (customer_id)
WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
"""

CUSTOMER_COUNTS_SQL = f"""
SELECT customer_state, month, count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM ({ORDER_CUSTOMERS_SQL})
GROUP BY CUBE (customer_state, month)
HAVING orders > 0
"""

SORTED_ORDER_VALUES_SQL = expand_sql("""
SELECT customer_state, list(order_value ORDER BY order_value) AS amounts
FROM shop_orders
JOIN {{order_totals}} USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
WHERE order_value >= 0
GROUP BY customer_state
""")

UNITS_SOLD_SQL = "SELECT product_id, count(*) AS n FROM order_items WHERE product_id NOTNULL GROUP BY ALL"

parametrize_data_sets = pytest.mark.parametrize("data_set", ["large", "odd", "empty"])


@parametrize_data_sets
def test_customer_counts_are_within_five_percent(spark, data_sets, data_set):
    counts = query_duckdb(data_sets[data_set], CUSTOMER_COUNTS_SQL)
    exact_counts = {(row["customer_state"], row["month"]): row for row in counts}
    for row in rows(estimates.approx_distinct_customers(spark, data_sets[data_set])):
        expected = exact_counts.pop((row["customer_state"], row["order_month"]))
        assert row["order_count"] == expected["orders"]
        assert row["approx_customers"] == pytest.approx(
            expected["customers"], rel=0.05, abs=2
        )
    assert not exact_counts


def test_saved_sketches_can_be_merged_across_groups(spark, data, folder):
    estimates.approx_distinct_customers(spark, data, folder)
    summer_sketches = read_table(spark, f"{folder}/customer_sketches").filter(
        "month(order_month) in (7, 8)"
    )
    query = f"SELECT DISTINCT customer_id FROM ({ORDER_CUSTOMERS_SQL}) WHERE month(month) IN (7, 8)"
    estimate = (
        summer_sketches.agg(*estimates.customer_metrics()).first().approx_customers
    )
    assert estimate == pytest.approx(len(query_duckdb(data, query)), rel=0.05)


@parametrize_data_sets
def test_percentile_rank_error_is_within_half_a_percent(spark, data_sets, data_set):
    data_dir = data_sets[data_set]
    by_state = {
        row["customer_state"]: row["amounts"]
        for row in query_duckdb(data_dir, SORTED_ORDER_VALUES_SQL)
    }
    result = rows(estimates.approx_order_value_quantiles(spark, data_dir))
    assert len(result) == len(by_state) * len(estimates.PERCENTILES)
    for row in result:
        amounts = by_state[row["customer_state"]]
        value = row["approx_value"]
        assert row["order_count"] == len(amounts) and value in amounts
        rank = len(amounts) * row["percentile_no"] / 100
        tolerance = 0.005 * len(amounts) + 1
        assert bisect_left(amounts, value) + 1 <= rank + tolerance
        assert bisect_right(amounts, value) >= rank - tolerance


@parametrize_data_sets
def test_best_seller_counts_are_within_error_bound(spark, data_sets, data_set):
    units = {
        row["product_id"]: row["n"]
        for row in query_duckdb(data_sets[data_set], UNITS_SOLD_SQL)
    }
    total_units = sum(units.values())
    tolerance = max(1, total_units / 10_000)
    result = rows(estimates.approx_best_selling_products(spark, data_sets[data_set]))
    result.sort(key=lambda row: (-row["approx_units"], row["product_id"]))
    assert [row["sales_rank"] for row in result] == list(
        range(1, min(100, len(units)) + 1)
    )
    expected_units = [units.pop(row["product_id"]) for row in result]
    assert [row["approx_units"] for row in result] == pytest.approx(
        expected_units, abs=tolerance
    )
    assert all(row["total_units"] == total_units for row in result)
    assert (
        max(units.values(), default=0) <= min(expected_units, default=0) + 2 * tolerance
    )


@pytest.mark.parametrize("hot_units", [0, 3_000])
def test_returns_full_top_k_when_products_exceed_sketch_capacity(spark, hot_units):
    product_id = (
        when(col("id") < hot_units, col("id") % 5).otherwise(col("id")).cast("string")
    )
    units = spark.range(9_000).select(product_id.alias("product_id"))
    result = rows(estimates.rank_best_sellers(units, limit=5, tracked=50))
    assert len({row["product_id"] for row in result}) == 5
    if hot_units:
        assert {row["product_id"] for row in result} == set("01234")
