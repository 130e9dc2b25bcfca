SELECT
    source, event_type, customer_state,
    count(*) AS document_count,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT order_id) FILTER (order_id <> '') AS order_count,
    min(occurred_at) AS first_at,
    max(occurred_at) AS last_at
FROM {{flat_events}}
GROUP BY ALL
