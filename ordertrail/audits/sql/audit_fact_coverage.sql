WITH candidates (fact_table, key, reason) AS (
    SELECT 'fct_events', [event_id], CASE
        WHEN coalesce(order_id, '') = '' THEN 'missing_order_id'
        WHEN coalesce(customer_id, '') = '' THEN 'missing_customer_id'
        WHEN order_value < 0 THEN 'negative_value'
        WHEN event_id IS NULL THEN 'missing_event_id'
    END
    FROM {{flat_events}}
    WHERE NOT is_review
    UNION ALL
    SELECT 'fct_reviews', [event_id], coalesce(reason, if(event_id IS NULL, 'missing_event_id', NULL))
    FROM {{validate_review_events}}
    UNION ALL
    SELECT 'fct_order_items', NULL, 'order_without_items'
    FROM {{flat_events}}
    WHERE event_type = 'order_placed' AND coalesce(len(items), 0) = 0
    UNION ALL
    SELECT 'fct_order_items', [order_id, item.product_id, item.order_item_id::VARCHAR], CASE
        WHEN coalesce(item.product_id, '') = '' THEN 'missing_product_id'
        WHEN order_id IS NULL OR item.order_item_id IS NULL THEN 'missing_key'
    END
    FROM (SELECT order_id, unnest(items) AS item FROM {{flat_events}} WHERE event_type = 'order_placed')
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY fact_table, key, reason) AS turn FROM candidates)
SELECT
    fact_table,
    coalesce(reason, if(turn = 1, 'fact', 'repeated_key')) AS outcome,
    count(*) AS row_count
FROM numbered
GROUP BY fact_table, outcome
