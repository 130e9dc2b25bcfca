SELECT
    order_id, product_id, order_item_id,
    count(*) AS line_count,
    count(DISTINCT [price, freight_value]) AS variants,
    min(price) AS min_price,
    max(price) AS max_price,
    (sum(price::DECIMAL(18, 2)) - min(price::DECIMAL(18, 2)))::DOUBLE AS excess_value
FROM order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY order_id, product_id, order_item_id
HAVING count(*) > 1
