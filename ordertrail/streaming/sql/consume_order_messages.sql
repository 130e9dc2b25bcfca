SELECT * EXCLUDE (msg_key, msg_value, appended_at, arrival_no, is_readable)
FROM {{parsed_messages}}
WHERE is_readable
