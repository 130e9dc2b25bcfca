SELECT
    (SELECT sum(price::DECIMAL(18, 2))::DOUBLE FROM {{sync_fact_order_items}}) AS total_revenue,
    avg(order_value) FILTER (event_type = 'order_placed') AS avg_order_value,
    count(DISTINCT customer_state) AS total_states,
    count(DISTINCT order_id) FILTER (event_type = 'order_placed') AS total_orders
FROM {{sync_fact_events}}
WHERE source = 'batch'
