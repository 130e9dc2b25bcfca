-- Every reached lifecycle step with the details of its order.
SELECT
    event_type, occurred_at, order_id, customer_id, customer_state, customer_city, order_status,
    order_value, freight_value, item_count, product_category
FROM {{order_steps}}
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN {{order_totals}} USING (order_id)
LEFT JOIN (
    SELECT order_id, first(category ORDER BY order_item_id NULLS LAST, category) AS product_category
    FROM {{categorized_lines}}
    WHERE category IS NOT NULL
    GROUP BY order_id
) USING (order_id)
WHERE occurred_at IS NOT NULL
