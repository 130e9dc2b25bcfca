SELECT
    store_seq,
    order_id,
    order_value,
    list_sum([item.price::DECIMAL(18, 2) FOR item IN items])::DOUBLE AS list_value,
    freight_value,
    list_sum([item.freight_value::DECIMAL(18, 2) FOR item IN items])::DOUBLE AS list_freight,
    item_count,
    CASE WHEN len(items) > 0 THEN list_count([item.order_item_id FOR item IN items]) END AS list_count
FROM {{flat_events}}
WHERE event_type = 'order_placed' AND source = 'batch' AND (
    round(order_value * 100) IS DISTINCT FROM round(list_value * 100)
    OR round(freight_value * 100) IS DISTINCT FROM round(list_freight * 100)
    OR item_count IS DISTINCT FROM list_count
)
