WITH records AS (
    SELECT 'shop_orders' AS table_name, COLUMNS(*)::VARCHAR FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, COLUMNS(*)::VARCHAR
    -- Adding zero turns -0.0 into 0.0.
    FROM (SELECT * REPLACE (price + 0 AS price, freight_value + 0 AS freight_value) FROM order_items)
    UNION ALL BY NAME
    SELECT 'shop_customers' AS table_name, * FROM shop_customers
    UNION ALL BY NAME
    SELECT 'shop_products' AS table_name, * FROM shop_products
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, COLUMNS(*)::VARCHAR FROM order_reviews
),
frequencies AS (
    SELECT table_name, column_name, count(*) AS frequency
    FROM (UNPIVOT records ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE content)
    GROUP BY table_name, column_name, content
)
SELECT
    table_name,
    column_name,
    coalesce(any_value(table_rows), 0) AS row_count,
    (row_count - coalesce(sum(frequency), 0))::BIGINT AS null_count,
    count(frequency) AS distinct_count,
    coalesce(max(frequency), 0) AS top_count,
    null_count = 0 AND top_count <= 1 AS is_key
FROM {{export_columns}}
LEFT JOIN (SELECT table_name, count(*) AS table_rows FROM records GROUP BY ALL) USING (table_name)
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name
