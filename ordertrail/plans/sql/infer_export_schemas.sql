WITH cells AS (
    SELECT c.table_name, column_name, fields[column_no] AS value, as_time[column_no] AS moment
    FROM {{export_columns}} AS c
    LEFT JOIN {{csv_records}} AS r ON r.table_name = c.table_name AND len(fields) = width
)
SELECT
    table_name,
    column_name,
    count(value) AS value_count,
    count(*) FILTER (regexp_full_match(value, '-?[0-9]+')) AS integer_values,
    count(*) FILTER (regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS decimal_values,
    count(moment) AS time_values,
    value_count - integer_values - decimal_values - time_values AS other_values,
    CASE value_count
        WHEN 0 THEN 'string'
        WHEN integer_values THEN 'bigint'
        WHEN integer_values + decimal_values THEN 'double'
        WHEN time_values THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY table_name, column_name
