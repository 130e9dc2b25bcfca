-- Without the JSON text and the position of each message.
SELECT
    'stream-' || order_id || '-' || event_type AS event_id,
    event_type, occurred_at, order_id AS msg_key
FROM {{order_events}}
