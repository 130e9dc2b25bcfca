SELECT
    grouping(order_month) = 1 AS all_months,
    grouping(customer_state) = 1 AS all_states,
    grouping(category) = 1 AS all_categories,
    order_month, customer_state, category,
    count(*) AS items_sold,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('month', occurred_at)::DATE AS order_month FROM {{sync_fact_order_items}})
GROUP BY CUBE (order_month, customer_state, category)
HAVING count(*) > 0
