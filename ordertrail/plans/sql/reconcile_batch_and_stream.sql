WITH batch AS (
    SELECT order_id, event_type, store_seq, occurred_at AS batch_at, order_value AS batch_value
    FROM {{flat_events}}
    WHERE source = 'batch'
    QUALIFY store_seq = max(store_seq) OVER (PARTITION BY order_id, event_type)
),
stream AS (
    SELECT order_id, event_type, arrival_no, occurred_at AS stream_at, order_value AS stream_value
    FROM {{parsed_messages}}
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY order_id, event_type)
)
SELECT
    order_id,
    event_type,
    CASE
        WHEN arrival_no IS NULL THEN 'batch_only'
        WHEN store_seq IS NULL THEN 'stream_only'
        WHEN batch_at IS DISTINCT FROM stream_at THEN 'time_differs'
        WHEN round(batch_value * 100) IS DISTINCT FROM round(stream_value * 100) THEN 'value_differs'
    END AS finding,
    batch_at, stream_at, batch_value, stream_value
FROM batch
FULL JOIN stream USING (order_id, event_type)
WHERE event_type IN ('order_placed', 'order_approved', 'order_shipped', 'order_delivered')
    AND order_id <> '' AND finding IS NOT NULL
