-- Without the event id, ingested_at, which is the time of the run, and the JSON text of the payload.
SELECT
    'review_submitted' AS event_type, review_creation_date AS occurred_at, 'batch' AS source,
    order_id, customer_id, customer_state, review_score, review_id
FROM order_reviews
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
WHERE review_creation_date IS NOT NULL
