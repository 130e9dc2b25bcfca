SELECT
    store_seq, event_id, event_type, occurred_at, ingested_at, source,
    order_id, customer_state, order_value
FROM {{flat_events}}
WHERE occurred_at >= TIMESTAMP '2024-10-01' AND occurred_at < TIMESTAMP '2024-11-01'
