-- The columns of the five exports, in order, with their types.
SELECT
    table_name,
    column_name,
    data_type,
    ordinal_position AS column_no,
    count(*) OVER (PARTITION BY table_name) AS width
FROM information_schema.columns
WHERE table_name IN ('shop_orders', 'order_items', 'shop_customers', 'shop_products', 'order_reviews')
