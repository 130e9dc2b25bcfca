SELECT
    order_id,
    min(occurred_at) FILTER (event_type = 'order_approved') AS approved_at,
    approved_at + INTERVAL 120 HOURS AS due_at,
    min(occurred_at) FILTER (event_type IN ('order_shipped', 'order_delivered')) AS shipped_at,
    if(shipped_at IS NULL, 'open', 'shipped_late') AS alert_state
FROM {{parsed_messages}}
WHERE order_id <> '' AND occurred_at <= appended_at
GROUP BY order_id
HAVING due_at < (SELECT max(appended_at) FROM order_messages) AND coalesce(shipped_at > due_at, true)
