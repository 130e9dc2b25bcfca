-- The totals of every order that has lines.
SELECT
    order_id,
    sum(price::DECIMAL(18, 2))::DOUBLE AS order_value,
    sum(freight_value::DECIMAL(18, 2))::DOUBLE AS freight_value,
    count(order_item_id) AS item_count
FROM order_items
GROUP BY order_id
