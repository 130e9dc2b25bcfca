SELECT 'fct_events' AS fact_table, event_type, count(*) AS row_count
FROM {{sync_fact_events}}
GROUP BY event_type
UNION ALL
SELECT 'fct_reviews', NULL, count(*) FROM {{sync_fact_reviews}}
UNION ALL
SELECT 'fct_order_items', NULL, count(*) FROM {{sync_fact_order_items}}
