SELECT
    'stream-' || order_id || '-' || event_type AS event_id, event_type, occurred_at,
    'stream' AS source, order_id, customer_id, customer_state, customer_city, order_status,
    order_value, freight_value, item_count, product_category
FROM (SELECT * FROM {{flat_events}} WHERE source = 'batch')
JOIN {{reconcile_batch_and_stream}} USING (order_id, event_type)
WHERE finding = 'batch_only'
QUALIFY store_seq = max(store_seq) OVER (PARTITION BY order_id, event_type)
