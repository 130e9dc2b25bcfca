WITH placements AS (
    SELECT
        order_id,
        product_category AS category,
        occurred_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS span_start
    FROM {{parsed_messages}}
    WHERE event_type = 'order_placed' AND order_id <> '' AND product_category <> ''
        AND occurred_at <= appended_at
),
counts AS (
    SELECT span_start, category, count(DISTINCT order_id) AS order_count FROM placements GROUP BY ALL
)
SELECT
    span_start,
    (row_number() OVER (PARTITION BY span_start ORDER BY order_count DESC, category))::INTEGER
        AS category_rank,
    category,
    order_count
FROM counts
QUALIFY category_rank <= 3
