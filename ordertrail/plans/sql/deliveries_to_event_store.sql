WITH records AS (
    SELECT *, row_number() OVER (ORDER BY landed_at, file_name, record_no) AS delivery_no
    FROM {{judged_records}}
    WHERE is_good AND fields[1] IS NOT NULL
),
new_orders AS (
    SELECT * FROM {{order_records}}
    QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY order_id)
),
buyers AS (
    SELECT order_id, customer_id FROM new_orders
    UNION ALL
    SELECT order_id, customer_id FROM shop_orders ANTI JOIN new_orders USING (order_id)
),
new_customers AS (
    SELECT fields[1] AS customer_id, fields[2] AS customer_state
    FROM records
    WHERE table_name = 'shop_customers'
    QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY fields[1])
),
customers AS (
    SELECT * FROM new_customers
    UNION ALL
    SELECT customer_id, customer_state FROM shop_customers ANTI JOIN new_customers USING (customer_id)
),
new_lines AS (
    SELECT
        fields[1] AS order_id, as_integer[2] AS order_item_id, fields[3] AS product_id,
        as_amount[4] AS price
    FROM records
    WHERE table_name = 'order_items' AND order_item_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY delivery_no = min(delivery_no) OVER (PARTITION BY order_id, product_id, order_item_id)
),
order_values AS (
    SELECT order_id, sum(price::DECIMAL(18, 2))::DOUBLE AS order_value
    FROM (
        SELECT * FROM order_items
        UNION ALL BY NAME
        SELECT * FROM new_lines ANTI JOIN order_items USING (order_id, product_id, order_item_id)
    )
    GROUP BY order_id
),
new_reviews AS (
    SELECT
        fields[1] AS review_id, fields[2] AS order_id, as_integer[3] AS review_score,
        as_time[5] AS occurred_at, 'review_submitted' AS event_type
    FROM records
    WHERE table_name = 'order_reviews' AND order_id IS NOT NULL
    QUALIFY delivery_no = min(delivery_no) OVER (PARTITION BY review_id, order_id)
),
new_steps AS (
    SELECT
        order_id,
        unnest(['order_placed', 'order_approved', 'order_shipped', 'order_delivered']) AS event_type,
        unnest([
            order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date
        ]) AS occurred_at
    FROM new_orders
),
events AS (
    SELECT *
    FROM new_steps
    ANTI JOIN (FROM {{order_steps}} WHERE occurred_at IS NOT NULL) USING (order_id, event_type)
    LEFT JOIN order_values USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM new_reviews ANTI JOIN order_reviews USING (review_id, order_id)
)
SELECT *
FROM events
LEFT JOIN buyers USING (order_id)
LEFT JOIN customers USING (customer_id)
WHERE occurred_at IS NOT NULL
