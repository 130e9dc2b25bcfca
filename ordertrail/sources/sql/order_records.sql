-- The usable records of the delivered order files.
SELECT
    fields[1] AS order_id,
    fields[2] AS customer_id,
    fields[3] AS order_status,
    as_time[4] AS order_purchase_timestamp,
    as_time[5] AS order_approved_at,
    as_time[6] AS order_delivered_carrier_date,
    as_time[7] AS order_delivered_customer_date,
    file_name,
    row_number() OVER (ORDER BY landed_at, file_name, record_no) AS delivery_no
FROM {{judged_records}}
WHERE table_name = 'shop_orders' AND is_good AND fields[1] IS NOT NULL
