WITH latest AS (
    SELECT *
    FROM order_reviews
    JOIN shop_orders USING (order_id)
    WHERE review_score BETWEEN 1 AND 5 AND review_creation_date IS NOT NULL
        AND order_purchase_timestamp IS NOT NULL
        AND coalesce(order_delivered_customer_date >= order_purchase_timestamp, true)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY review_creation_date DESC, review_score
    )
)
SELECT
    CASE WHEN order_delivered_customer_date::DATE <= review_creation_date::DATE THEN
        least(order_delivered_customer_date::DATE - order_purchase_timestamp::DATE, 60)
    END::INTEGER AS delivery_days,
    count(*) AS order_count,
    avg(review_score) AS avg_score,
    avg((review_score <= 2)::INTEGER) AS low_share
FROM latest
GROUP BY delivery_days
