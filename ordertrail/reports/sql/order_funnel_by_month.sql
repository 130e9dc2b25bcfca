WITH placed_orders AS (
    SELECT min(occurred_at) FILTER (event_type = 'order_placed') AS placed_at, list(event_type) AS types
    FROM {{flat_events}}
    WHERE order_id <> '' AND occurred_at <= TIMESTAMP '2025-03-01'
    GROUP BY order_id
    HAVING placed_at IS NOT NULL
)
SELECT
    date_trunc('month', placed_at)::DATE AS order_month,
    count(*) AS placed,
    count(*) FILTER (list_contains(types, 'order_approved')) AS approved,
    count(*) FILTER (list_contains(types, 'order_shipped')) AS shipped,
    count(*) FILTER (list_contains(types, 'order_delivered')) AS delivered,
    count(*) FILTER (list_contains(types, 'review_submitted')) AS reviewed,
    count(*) FILTER (list_has_all(types, ['order_approved', 'order_shipped', 'order_delivered']))
        AS complete,
    delivered / placed AS delivered_share
FROM placed_orders
GROUP BY order_month
