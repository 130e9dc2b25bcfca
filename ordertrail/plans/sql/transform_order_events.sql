-- Without ingested_at, which is the time of the run, and the JSON text of the payload.
SELECT
    'batch-' || order_id || '-' || event_type AS event_id,
    'batch' AS source,
    * EXCLUDE (product_category)
FROM {{order_events}}
