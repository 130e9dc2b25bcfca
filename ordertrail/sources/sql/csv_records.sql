-- The records of the delivered files, with every field read as each type that it could have.
WITH files AS (
    SELECT *, regexp_extract_all(ltrim(file_text, chr(65279)), '("[^"]*"|[^"\r\n])+') AS lines
    FROM export_files
),
records AS (
    SELECT
        file_name, table_name, landed_at,
        generate_subscripts(lines, 1) - 1 AS record_no,
        unnest(lines) AS line
    FROM files
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM records
    WHERE record_no > 0
)
SELECT
    file_name, table_name, landed_at, record_no, fields,
    list_transform(fields, lambda field: try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER))
        AS as_integer,
    list_transform(fields, lambda field: try_cast(regexp_extract(field, '^[+-]?[\d.]+$') AS DOUBLE))
        AS as_amount,
    list_transform(fields, lambda field: try_cast(
        regexp_extract(field, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP
    )) AS as_time
FROM split
