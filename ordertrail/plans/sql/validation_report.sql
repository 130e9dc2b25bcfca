WITH judged AS (
    SELECT if(is_review, 'reviews', 'orders') AS rule_set, list_distinct([
        CASE WHEN coalesce(order_id, '') = '' THEN 'missing_order_id' END,
        CASE WHEN NOT is_review AND coalesce(customer_id, '') = '' THEN 'missing_customer_id' END,
        CASE WHEN NOT is_review AND occurred_at IS NULL THEN 'missing_time' END,
        CASE WHEN NOT is_review AND order_value < 0 THEN 'negative_value' END,
        CASE WHEN NOT is_review AND occurred_at > TIMESTAMP '2025-03-01' THEN 'future_time' END,
        CASE WHEN is_review AND score IS NULL THEN 'missing_score' END,
        CASE WHEN is_review AND score NOT BETWEEN 1 AND 5 THEN 'score_out_of_range' END
    ]) AS broken
    FROM {{flat_events}}
),
rules AS (
    SELECT 'orders' AS rule_set, unnest([
        'missing_order_id', 'missing_customer_id', 'missing_time', 'negative_value',
        'future_time', 'any'
    ]) AS rule_name
    UNION ALL
    SELECT 'reviews', unnest(['missing_order_id', 'missing_score', 'score_out_of_range', 'any'])
)
SELECT
    rule_set,
    rule_name,
    count(broken) AS checked,
    count(*) FILTER (list_contains(broken, rule_name) OR rule_name = 'any' AND len(broken) > 0)
        AS failed,
    checked - failed AS passed,
    100 * failed / nullif(checked, 0) AS failed_pct
FROM rules
LEFT JOIN judged USING (rule_set)
GROUP BY rule_set, rule_name
