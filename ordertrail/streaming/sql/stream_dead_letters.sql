SELECT
    msg_partition, msg_offset, appended_at, msg_key, msg_value,
    CASE
        WHEN NOT is_readable THEN 'unreadable'
        WHEN coalesce(event_id, '') = '' THEN 'missing_event_id'
        WHEN coalesce(order_id, '') = '' THEN 'missing_order_id'
        WHEN coalesce(customer_id, '') = '' THEN 'missing_customer_id'
        WHEN occurred_at IS NULL THEN 'missing_time'
        WHEN order_value < 0 THEN 'negative_value'
        WHEN occurred_at > appended_at THEN 'future_time'
    END AS reason
FROM {{parsed_messages}}
WHERE reason IS NOT NULL
