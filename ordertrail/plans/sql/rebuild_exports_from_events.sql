WITH steps AS (
    SELECT *
    FROM {{flat_events}}
    WHERE order_id <> ''
        AND event_type IN ('order_placed', 'order_approved', 'order_shipped', 'order_delivered')
),
orders AS (
    SELECT
        order_id,
        last(customer_id ORDER BY store_seq) AS customer_id,
        last(order_status ORDER BY store_seq) AS order_status,
        last(occurred_at ORDER BY store_seq) FILTER (event_type = 'order_placed') AS placed_at,
        last(occurred_at ORDER BY store_seq) FILTER (event_type = 'order_approved') AS approved_at,
        last(occurred_at ORDER BY store_seq) FILTER (event_type = 'order_shipped') AS shipped_at,
        last(occurred_at ORDER BY store_seq) FILTER (event_type = 'order_delivered') AS delivered_at,
        last(items ORDER BY store_seq) FILTER (len(items) > 0) AS items
    FROM steps
    GROUP BY order_id
),
customers AS (
    SELECT customer_id, customer_state, customer_city
    FROM steps
    WHERE customer_id <> ''
    QUALIFY store_seq = max(store_seq) OVER (PARTITION BY customer_id)
),
reviews AS (
    SELECT order_id, count(DISTINCT [review_id]) AS reviews
    FROM {{flat_events}}
    WHERE is_review
    GROUP BY order_id
)
SELECT
    * EXCLUDE (items, reviews),
    coalesce(len(items), 0) AS line_count,
    list_sum([item.price::DECIMAL(18, 2) FOR item IN items])::DOUBLE AS order_value,
    coalesce(reviews.reviews, 0) AS review_count
FROM orders
LEFT JOIN customers USING (customer_id)
LEFT JOIN reviews USING (order_id)
