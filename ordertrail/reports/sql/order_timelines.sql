SELECT
    store_seq, order_id, (row_number() OVER timeline)::INTEGER AS step_no,
    event_type, source, occurred_at,
    lag(event_type) OVER timeline AS previous_type,
    (epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER timeline)) // 1000000 AS wait_seconds,
    lead(store_seq) OVER timeline IS NULL AS is_latest
FROM {{flat_events}}
WHERE order_id <> '' AND occurred_at IS NOT NULL
WINDOW timeline AS (PARTITION BY order_id ORDER BY occurred_at, store_seq)
