SELECT shop_orders.*, customer_state, customer_city, items, order_value, freight_value, item_count
FROM shop_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN {{order_totals}} USING (order_id)
LEFT JOIN (
    SELECT order_id, list(
        struct_pack(order_item_id, product_id, category, price, freight_value)
        ORDER BY order_item_id NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST,
            price NULLS FIRST, freight_value NULLS FIRST
    ) AS items
    FROM {{categorized_lines}}
    GROUP BY order_id
) USING (order_id)
