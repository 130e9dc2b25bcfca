SELECT
    msg_partition, msg_offset, event_id, m.customer_id,
    c.customer_id IS NOT NULL AS customer_known,
    coalesce(m.customer_state, c.customer_state) AS customer_state,
    coalesce(m.customer_city, c.customer_city) AS customer_city,
    coalesce(m.customer_state <> c.customer_state, false) AS state_conflict
FROM {{parsed_messages}} AS m
LEFT JOIN shop_customers AS c ON c.customer_id = m.customer_id
WHERE m.customer_id <> ''
