WITH delays AS (
    SELECT appended_at, floor((epoch_us(appended_at) - epoch_us(occurred_at)) / 1e6)::BIGINT AS delay
    FROM {{parsed_messages}}
    WHERE occurred_at IS NOT NULL
)
SELECT
    appended_at::DATE AS arrival_date,
    CASE
        WHEN delay < 0 THEN 'future'
        WHEN delay < 60 THEN 'under_1_minute'
        WHEN delay < 3600 THEN 'under_1_hour'
        WHEN delay < 86400 THEN 'under_1_day'
        WHEN delay < 604800 THEN 'under_1_week'
        ELSE 'longer'
    END AS delay_band,
    count(*) AS message_count,
    max(delay) AS max_delay_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS day_share
FROM delays
GROUP BY arrival_date, delay_band
