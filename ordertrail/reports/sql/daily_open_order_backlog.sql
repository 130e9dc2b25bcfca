WITH counted AS (
    SELECT
        customer_state,
        order_purchase_timestamp::DATE AS placed_on,
        order_delivered_customer_date::DATE AS delivered_on
    FROM shop_orders
    LEFT JOIN shop_customers USING (customer_id)
    WHERE order_purchase_timestamp < TIMESTAMP '2025-01-01'
        AND coalesce(order_status, '') NOT IN ('canceled', 'out_of_stock')
        AND coalesce(order_delivered_customer_date >= order_purchase_timestamp, true)
),
calendar AS (
    SELECT
        customer_state AS state,
        unnest(range(min(placed_on), DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM counted
    GROUP BY customer_state
)
SELECT
    customer_state,
    backlog_date,
    count(*) FILTER (placed_on = backlog_date) AS placed,
    count(*) FILTER (delivered_on = backlog_date) AS delivered,
    count(*) FILTER (placed_on <= backlog_date AND coalesce(delivered_on > backlog_date, true))
        AS open_orders
FROM calendar
JOIN counted ON state IS NOT DISTINCT FROM customer_state
GROUP BY customer_state, backlog_date
