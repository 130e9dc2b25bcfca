WITH candidates AS (
    SELECT *, 'store' AS layer, store_seq AS turn FROM {{flat_events}}
    UNION ALL BY NAME
    SELECT *, 'topic' AS layer, arrival_no AS turn FROM {{parsed_messages}}
)
SELECT
    order_id, event_type, occurred_at, customer_id, customer_state, order_value, layer,
    count(DISTINCT layer) OVER (PARTITION BY order_id, event_type) = 2 AS in_both
FROM candidates
WHERE event_type IN ('order_placed', 'order_approved', 'order_shipped', 'order_delivered')
    AND order_id <> '' AND customer_id <> '' AND coalesce(order_value, 0) >= 0
QUALIFY 1 = row_number() OVER (PARTITION BY order_id, event_type ORDER BY layer, turn)
