WITH steps AS (
    SELECT
        *,
        lag(occurred_at IGNORE NULLS) OVER lifecycle AS previous_at,
        lead(occurred_at IGNORE NULLS) OVER lifecycle AS next_at
    FROM {{order_steps}}
    WINDOW lifecycle AS (PARTITION BY order_id ORDER BY step_no)
)
SELECT order_id, event_type, finding, occurred_at, previous_at
FROM (SELECT *, unnest(['skipped', 'out_of_sequence', 'future']) AS finding FROM steps)
WHERE CASE finding
    WHEN 'skipped' THEN occurred_at IS NULL AND next_at IS NOT NULL
    WHEN 'out_of_sequence' THEN occurred_at < previous_at
    ELSE occurred_at > TIMESTAMP '2025-03-01'
END
