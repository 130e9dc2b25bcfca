SELECT
    row_number() OVER (ORDER BY occurred_at, store_seq) - 1 AS replay_position,
    replay_position // 10000 AS batch_no,
    store_seq, event_id, event_type, occurred_at, payload.order_id AS msg_key
FROM stored_events
WHERE occurred_at IS NOT NULL
