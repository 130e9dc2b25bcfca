WITH delivered AS (
    SELECT
        fields[1] AS order_id, as_integer[2] AS order_item_id, fields[3] AS product_id,
        as_amount[4] AS price, as_amount[5] AS freight_value
    FROM {{judged_records}}
    WHERE table_name = 'order_items' AND is_good
        AND order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, product_id, order_item_id ORDER BY landed_at, file_name, record_no
    )
),
lines AS (
    SELECT *, false AS is_added FROM order_items
    UNION ALL
    SELECT *, true FROM delivered ANTI JOIN order_items USING (order_id, product_id, order_item_id)
)
SELECT
    order_id,
    count(*) FILTER (is_added) AS added_lines,
    (sum(price::DECIMAL(18, 2)) FILTER (NOT is_added))::DOUBLE AS old_value,
    sum(price::DECIMAL(18, 2))::DOUBLE AS order_value,
    sum(freight_value::DECIMAL(18, 2))::DOUBLE AS freight_value,
    count(order_item_id) AS item_count
FROM lines
GROUP BY order_id
HAVING bool_or(is_added)
