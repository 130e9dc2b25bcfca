WITH daily AS (
    SELECT
        category,
        order_purchase_timestamp::DATE AS order_date,
        count(*) AS units_sold,
        sum(price::DECIMAL(18, 2)) AS total
    FROM {{categorized_lines}}
    JOIN shop_orders USING (order_id)
    WHERE price IS NOT NULL AND order_purchase_timestamp <= TIMESTAMP '2025-03-01'
    GROUP BY category, order_date
)
SELECT
    category, order_date, units_sold, total::DOUBLE AS revenue,
    (sum(total) OVER (calendar RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d,
    (sum(total) OVER (calendar RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS revenue_28d,
    (sum(total) OVER calendar)::DOUBLE AS revenue_to_date
FROM daily
WINDOW calendar AS (PARTITION BY category ORDER BY order_date)
