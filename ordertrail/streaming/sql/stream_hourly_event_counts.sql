SELECT
    date_trunc('hour', occurred_at) AS hour_start,
    event_type,
    count(DISTINCT event_id) AS event_count,
    count(*) AS message_count
FROM {{parsed_messages}}
WHERE event_id IS NOT NULL AND occurred_at <= appended_at
GROUP BY hour_start, event_type
