SELECT
    order_id, customer_id, placed_at,
    row_number() OVER history AS order_no,
    (epoch_us(placed_at) - epoch_us(lag(placed_at) OVER history)) // 1000000 AS seconds_since_previous,
    order_value,
    (sum(coalesce(order_value, 0)::DECIMAL(18, 2)) OVER history)::DOUBLE AS spend_to_date
FROM (SELECT *, order_purchase_timestamp AS placed_at FROM shop_orders)
LEFT JOIN {{order_totals}} USING (order_id)
WHERE customer_id <> '' AND placed_at IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY placed_at, order_id)
