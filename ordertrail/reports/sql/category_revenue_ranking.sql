WITH sales AS (
    SELECT
        category,
        count(*) AS items_sold,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(price::DECIMAL(18, 2)), 0) AS total,
        coalesce(sum(freight_value::DECIMAL(18, 2)), 0)::DOUBLE AS freight
    FROM {{sync_fact_order_items}}
    GROUP BY category
)
SELECT
    category, items_sold, order_count, total::DOUBLE AS revenue, freight,
    total::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS revenue_share,
    CASE WHEN category IS NOT NULL THEN
        row_number() OVER (PARTITION BY category IS NULL ORDER BY total DESC, category)
    END::INTEGER AS revenue_rank
FROM sales
