SELECT
    event_id, event_type, occurred_at, ingested_at, source, order_id, customer_id, customer_state,
    customer_city, order_status, order_value, freight_value, item_count, product_category
FROM (
    SELECT * FROM {{flat_events}}
    UNION ALL BY NAME
    SELECT *
    FROM {{parsed_messages}}
    ANTI JOIN stored_events USING (event_id)
    WHERE event_id IS NOT NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY event_id)
)
