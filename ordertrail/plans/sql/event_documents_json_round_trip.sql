SELECT
    * EXCLUDE (payload),
    payload IS NOT NULL AS has_payload,
    payload.* EXCLUDE (review_score, col4),
    coalesce(nullif(payload.review_score, 0), payload.col4) AS review_score
FROM stored_events
