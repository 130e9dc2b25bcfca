-- Every message once, with the typed fields of its envelope and payload.
WITH texts AS (
    SELECT *, list_transform(
        json_extract(document, [
            '$.event_id', '$.event_type', '$.occurred_at', '$.ingested_at', '$.source',
            '$.payload.order_id', '$.payload.customer_id', '$.payload.customer_state',
            '$.payload.customer_city', '$.payload.order_status', '$.payload.order_value',
            '$.payload.freight_value', '$.payload.item_count', '$.payload.product_category'
        ]),
        lambda value: CASE WHEN value::VARCHAR <> 'NaN' THEN value ->> '$' END
    ) AS as_text
    FROM {{message_objects}}
),
times AS (
    SELECT *, list_transform(as_text, lambda value: CASE
        WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        THEN try_cast(value AS TIMESTAMP)
    END) AS as_time
    FROM texts
)
SELECT
    msg_key, msg_value, msg_partition, msg_offset, appended_at,
    row_number() OVER (ORDER BY appended_at, msg_partition, msg_offset) AS arrival_no,
    document IS NOT NULL AS is_readable,
    as_text[1] AS event_id,
    as_text[2] AS event_type,
    as_time[3] AS occurred_at,
    as_time[4] AS ingested_at,
    as_text[5] AS source,
    as_text[6] AS order_id,
    as_text[7] AS customer_id,
    as_text[8] AS customer_state,
    as_text[9] AS customer_city,
    as_text[10] AS order_status,
    try_cast(as_text[11] AS DOUBLE) AS order_value,
    try_cast(as_text[12] AS DOUBLE) AS freight_value,
    try_cast(regexp_extract(as_text[13], '^-?\d+$') AS BIGINT) AS item_count,
    as_text[14] AS product_category
FROM times
