WITH steps AS (
    SELECT
        order_id,
        unnest(['order_placed', 'order_approved', 'order_shipped', 'order_delivered']) AS event_type,
        unnest([
            order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date
        ]) AS occurred_at,
        customer_id, order_status, file_name, delivery_no
    FROM {{order_records}}
)
SELECT * EXCLUDE (delivery_no)
FROM steps
ANTI JOIN {{order_events}} USING (order_id, event_type)
WHERE occurred_at IS NOT NULL
QUALIFY delivery_no = min(delivery_no) OVER (PARTITION BY order_id, event_type)
