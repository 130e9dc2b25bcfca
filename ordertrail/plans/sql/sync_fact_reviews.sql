SELECT * EXCLUDE (store_seq)
FROM {{review_offers}}
QUALIFY store_seq = min(store_seq) OVER (PARTITION BY event_id)
