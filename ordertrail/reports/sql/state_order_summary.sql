WITH placed AS (
    SELECT * FROM {{sync_fact_events}} WHERE event_type = 'order_placed' AND source = 'batch'
),
cities AS (
    SELECT customer_state AS state, customer_city AS top_city, count(DISTINCT order_id) AS top_city_orders
    FROM placed
    WHERE customer_city IS NOT NULL
    GROUP BY state, top_city
    QUALIFY 1 = row_number() OVER (PARTITION BY state ORDER BY top_city_orders DESC, top_city)
)
SELECT
    customer_state,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    avg(order_value) AS avg_order_value,
    avg(freight_value) AS avg_freight,
    top_city,
    top_city_orders
FROM placed
LEFT JOIN cities ON state IS NOT DISTINCT FROM customer_state
GROUP BY ALL
