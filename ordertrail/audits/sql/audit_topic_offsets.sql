WITH received AS (
    SELECT
        msg_partition,
        msg_offset,
        count(*) AS deliveries,
        lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS next_offset
    FROM order_messages
    GROUP BY msg_partition, msg_offset
),
repeated AS (
    SELECT *, msg_offset - row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS run
    FROM received
    WHERE deliveries > 1
)
SELECT
    msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    'redelivered' AS finding, count(*) AS offset_count, sum(deliveries - 1)::BIGINT AS extra_deliveries
FROM repeated
GROUP BY msg_partition, run
UNION ALL
SELECT msg_partition, msg_offset + 1, next_offset - 1, 'missing', next_offset - msg_offset - 1, 0
FROM received
WHERE next_offset > msg_offset + 1
