SELECT
    file_name,
    table_name,
    count(record_no) AS record_count,
    count(*) FILTER (is_good) AS good_records,
    count(*) FILTER (NOT is_good) AS bad_records
FROM export_files
LEFT JOIN {{judged_records}} USING (file_name, table_name)
GROUP BY file_name, table_name
