-- The rows that stored events offer to fct_order_items.
SELECT
    store_seq, list_index, order_id, item.product_id, item.category, item.price,
    item.freight_value, item.order_item_id, customer_state, occurred_at
FROM (
    SELECT
        store_seq, order_id, customer_state, occurred_at,
        unnest(items) AS item, generate_subscripts(items, 1) AS list_index
    FROM {{flat_events}}
    WHERE event_type = 'order_placed'
)
WHERE order_id IS NOT NULL AND item.product_id <> '' AND item.order_item_id IS NOT NULL
