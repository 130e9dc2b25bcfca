-- Every pair of products that shares an order.
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_orders,
    a.holders AS orders_a,
    b.holders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM holdings) / (a.holders * b.holders) AS lift
FROM holdings AS a
JOIN holdings AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
