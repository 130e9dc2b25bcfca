WITH weeks AS (
    SELECT date_trunc('week', occurred_at)::DATE AS week_start, count(DISTINCT order_id) AS order_count
    FROM {{sync_fact_events}}
    WHERE event_type = 'order_placed' AND source = 'batch' AND occurred_at IS NOT NULL
    GROUP BY week_start
)
SELECT
    weeks.*,
    weeks.order_count - coalesce(earlier.order_count, 0) AS order_change,
    weeks.week_start = (SELECT first(week_start ORDER BY order_count DESC, week_start) FROM weeks)
        AS is_peak
FROM weeks
LEFT JOIN weeks AS earlier ON earlier.week_start = weeks.week_start - 7
