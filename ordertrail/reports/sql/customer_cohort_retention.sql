WITH purchases AS (
    SELECT
        customer_id,
        date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY customer_id))::DATE
            AS cohort_month,
        date_diff('month', cohort_month, order_purchase_timestamp)::INTEGER AS months_since
    FROM shop_orders
    WHERE customer_id <> '' AND order_purchase_timestamp <= TIMESTAMP '2025-03-01'
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY cohort_month
)
SELECT
    cohort_month, months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(*) AS order_count,
    active_customers / cohort_size AS retention
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
