-- The events that come out when all messages are in one batch, so that none is late.
SELECT DISTINCT event_id, occurred_at
FROM {{parsed_messages}}
WHERE event_id IS NOT NULL AND occurred_at <= appended_at
