WITH members AS (
    SELECT m.* EXCLUDE (msg_value, document), key AS field_path, value, type
    FROM {{message_objects}} AS m, json_each(document)
    UNION ALL
    SELECT m.* EXCLUDE (msg_value, document), 'payload.' || key, value, type
    FROM {{message_objects}} AS m, json_each(document, '$.payload')
    WHERE json_type(document, '$.payload') = 'OBJECT'
)
SELECT
    field_path,
    CASE
        WHEN value::VARCHAR IN ('NaN', '"NaN"') THEN 'nan'
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(DISTINCT (msg_partition, msg_offset)) AS message_count,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen
FROM members
GROUP BY ALL
