-- Every message once, with its value as JSON if that is one whole object.
SELECT
    *,
    CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END::JSON
        AS document
FROM (SELECT DISTINCT * FROM order_messages)
