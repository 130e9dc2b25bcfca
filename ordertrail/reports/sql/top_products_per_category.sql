WITH sales AS (
    SELECT category, product_id, count(*) AS units_sold, sum(price::DECIMAL(18, 2)) AS total
    FROM {{categorized_lines}}
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY category, product_id
)
SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY total DESC, product_id))::INTEGER
        AS product_rank,
    product_id, units_sold, total::DOUBLE AS revenue,
    total::DOUBLE / nullif(sum(total) OVER (PARTITION BY category), 0)::DOUBLE AS category_share
FROM sales
QUALIFY product_rank <= 10
