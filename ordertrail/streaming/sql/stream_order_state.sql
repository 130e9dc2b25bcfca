SELECT
    order_id,
    last(event_type ORDER BY step_no) AS stage,
    last(order_status ORDER BY arrival_no) AS order_status,
    min(occurred_at) FILTER (step_no = 1) AS placed_at,
    min(occurred_at) FILTER (step_no = 2) AS approved_at,
    min(occurred_at) FILTER (step_no = 3) AS shipped_at,
    min(occurred_at) FILTER (step_no = 4) AS delivered_at,
    max(appended_at) AS last_seen_at
FROM {{parsed_messages}}
JOIN (
    VALUES (1, 'order_placed'), (2, 'order_approved'), (3, 'order_shipped'), (4, 'order_delivered')
) AS steps (step_no, event_type) USING (event_type)
WHERE order_id <> '' AND occurred_at <= appended_at
GROUP BY order_id
