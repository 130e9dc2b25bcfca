-- Every stored event with its payload's fields, and the review score under either name.
SELECT
    * EXCLUDE (payload),
    payload.*,
    coalesce(nullif(payload.review_score, 0), payload.col4) AS score,
    event_type IS NOT DISTINCT FROM 'review_submitted' AS is_review
FROM stored_events
