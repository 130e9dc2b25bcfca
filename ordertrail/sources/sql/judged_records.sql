-- The delivered records, each with whether it fits the schema of its table.
SELECT *, coalesce(len(fields) = len(types) AND list_bool_and(list_transform(
    types,
    lambda kind, i: fields[i] IS NULL OR CASE kind
        WHEN 'INTEGER' THEN as_integer[i] IS NOT NULL
        WHEN 'DOUBLE' THEN as_amount[i] IS NOT NULL
        WHEN 'TIMESTAMP' THEN as_time[i] IS NOT NULL
        ELSE true
    END
)), false) AS is_good
FROM {{csv_records}}
LEFT JOIN (
    SELECT table_name, list(data_type ORDER BY column_no) AS types
    FROM {{export_columns}}
    GROUP BY table_name
) USING (table_name)
