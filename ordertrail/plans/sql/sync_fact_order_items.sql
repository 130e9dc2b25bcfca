SELECT * EXCLUDE (store_seq, list_index)
FROM {{item_offers}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, product_id, order_item_id ORDER BY store_seq, list_index
)
