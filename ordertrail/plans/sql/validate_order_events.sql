SELECT
    store_seq, event_id, event_type, occurred_at, order_id,
    CASE
        WHEN coalesce(order_id, '') = '' THEN 'missing_order_id'
        WHEN coalesce(customer_id, '') = '' THEN 'missing_customer_id'
        WHEN occurred_at IS NULL THEN 'missing_time'
        WHEN order_value < 0 THEN 'negative_value'
        WHEN occurred_at > TIMESTAMP '2025-03-01' THEN 'future_time'
    END AS reason,
    reason IS NULL AS is_valid
FROM {{flat_events}}
WHERE NOT is_review
