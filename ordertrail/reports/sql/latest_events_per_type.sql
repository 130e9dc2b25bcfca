SELECT
    event_type,
    (row_number() OVER (PARTITION BY event_type ORDER BY occurred_at DESC, store_seq DESC))::INTEGER
        AS recency_rank,
    store_seq, event_id, occurred_at, source, order_id, customer_state
FROM {{flat_events}}
WHERE occurred_at <= TIMESTAMP '2025-03-01'
QUALIFY recency_rank <= 100
