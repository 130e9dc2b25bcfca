WITH scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY order_id
)
SELECT
    category,
    count(*) AS order_count,
    count(score) AS reviewed_orders,
    count(*) FILTER (score <= 2) AS low_orders,
    avg(score) AS avg_score
FROM (SELECT DISTINCT order_id, category FROM {{categorized_lines}} WHERE order_id IS NOT NULL)
LEFT JOIN scores USING (order_id)
GROUP BY category
