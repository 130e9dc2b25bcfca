SELECT
    event_id, event_type, occurred_at, ingested_at, source,
    order_id, customer_id, customer_state, customer_city, order_status,
    order_value, freight_value, try_cast(item_count AS INTEGER) AS item_count, product_category
FROM {{parsed_messages}}
WHERE event_id IS NOT NULL AND order_id <> '' AND customer_id <> '' AND coalesce(order_value, 0) >= 0
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY event_id)
