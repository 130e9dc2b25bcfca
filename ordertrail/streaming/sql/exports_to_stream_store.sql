-- Without ingested_at, which is the time of sending.
SELECT 'stream-' || order_id || '-' || event_type AS event_id, 'stream' AS source, *
FROM {{order_events}}
