-- The rows that stored events offer to fct_reviews.
SELECT
    store_seq, event_id, occurred_at, ingested_at, order_id, customer_id, customer_state,
    score AS review_score
FROM {{flat_events}}
WHERE is_review AND event_id IS NOT NULL AND order_id <> '' AND score BETWEEN 1 AND 5
