-- The four lifecycle steps of every order, reached or not.
SELECT
    order_id,
    customer_id,
    order_status,
    unnest([1, 2, 3, 4]) AS step_no,
    unnest(['order_placed', 'order_approved', 'order_shipped', 'order_delivered']) AS event_type,
    unnest([
        order_purchase_timestamp, order_approved_at,
        order_delivered_carrier_date, order_delivered_customer_date
    ]) AS occurred_at
FROM shop_orders
