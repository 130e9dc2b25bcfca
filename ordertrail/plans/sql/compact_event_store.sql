SELECT store_seq, event_id, event_type, source, occurred_at, order_id, count(*) OVER event AS copies
FROM {{flat_events}}
WHERE event_type IS NOT NULL AND order_id <> ''
WINDOW event AS (PARTITION BY source, event_type, order_id, review_id)
QUALIFY store_seq = min(store_seq) OVER event
UNION ALL
SELECT store_seq, event_id, event_type, source, occurred_at, order_id, 1
FROM {{flat_events}}
WHERE event_type IS NULL OR coalesce(order_id, '') = ''
