SELECT
    file_name,
    record_no::INTEGER AS record_no,
    CASE WHEN len(fields) = 5 THEN fields[1] END AS review_id,
    CASE WHEN len(fields) = 5 THEN fields[2] END AS order_id,
    CASE WHEN len(fields) = 5 THEN as_integer[3] END AS review_score,
    CASE WHEN len(fields) = 5 THEN replace(fields[4], e'\r\n', e'\n') END AS review_comment,
    CASE WHEN len(fields) = 5 THEN as_time[5] END AS review_creation_date,
    CASE
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN fields[3] IS NOT NULL AND review_score IS NULL THEN 'bad_score'
        WHEN fields[5] IS NOT NULL AND review_creation_date IS NULL THEN 'bad_time'
    END AS problem
FROM {{csv_records}}
WHERE table_name = 'order_reviews'
