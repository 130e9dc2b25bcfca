WITH valid AS (
    SELECT *
    FROM {{order_events}}
    WHERE order_id <> '' AND customer_id <> '' AND occurred_at <= TIMESTAMP '2025-03-01'
        AND coalesce(order_value, 0) >= 0
),
placed AS (SELECT * FROM valid WHERE event_type = 'order_placed'),
items AS (
    SELECT min(price)::DECIMAL(18, 2) AS price
    FROM order_items
    SEMI JOIN placed USING (order_id)
    WHERE product_id <> '' AND order_item_id IS NOT NULL
    GROUP BY order_id, product_id, order_item_id
)
SELECT
    (SELECT count(*) FROM valid) AS order_events,
    (
        SELECT count(*)
        FROM order_reviews
        WHERE review_creation_date IS NOT NULL AND order_id <> '' AND review_score BETWEEN 1 AND 5
    ) AS review_events,
    (SELECT count(*) FROM items) AS item_rows,
    (SELECT count(*) FROM placed) AS total_orders,
    (SELECT count(DISTINCT customer_state) FROM valid) AS total_states,
    (SELECT sum(price)::DOUBLE FROM items) AS total_revenue,
    (SELECT avg(order_value) FROM placed) AS avg_order_value
