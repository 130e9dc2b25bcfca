WITH pointers (link_name, id, is_matched) AS (
    SELECT 'order_customer', customer_id, customer_id IN (SELECT customer_id FROM shop_customers)
    FROM shop_orders
    UNION ALL
    SELECT 'item_product', product_id, product_id IN (SELECT product_id FROM shop_products)
    FROM order_items
    UNION ALL
    SELECT 'item_order', order_id, order_id IN (SELECT order_id FROM shop_orders) FROM order_items
    UNION ALL
    SELECT 'review_order', order_id, order_id IN (SELECT order_id FROM shop_orders) FROM order_reviews
    UNION ALL
    SELECT 'order_item', order_id, order_id IN (SELECT order_id FROM order_items) FROM shop_orders
    UNION ALL
    SELECT 'order_review', order_id, order_id IN (SELECT order_id FROM order_reviews) FROM shop_orders
),
links AS (
    SELECT unnest([
        'order_customer', 'item_product', 'item_order', 'review_order', 'order_item', 'order_review'
    ]) AS name
)
SELECT
    name AS link_name,
    count(pointers.link_name) AS row_count,
    row_count - count(id) AS null_rows,
    count(id) FILTER (is_matched) AS matched_rows,
    count(id) FILTER (is_matched IS NOT TRUE) AS dangling_rows,
    count(DISTINCT id) FILTER (is_matched IS NOT TRUE) AS dangling_ids
FROM links
LEFT JOIN pointers ON pointers.link_name = name
GROUP BY name
