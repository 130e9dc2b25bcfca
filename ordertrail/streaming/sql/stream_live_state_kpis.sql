WITH counted AS (
    SELECT *
    FROM {{parsed_messages}}
    WHERE event_type = 'order_placed' AND order_id <> '' AND customer_id <> ''
        AND coalesce(order_value, 0) >= 0
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id)
)
SELECT
    customer_state,
    count(*) AS order_count,
    coalesce(sum(order_value::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
    coalesce(sum(freight_value::DECIMAL(18, 2)), 0)::DOUBLE AS freight,
    avg(order_value) AS avg_order_value
FROM counted
GROUP BY customer_state
