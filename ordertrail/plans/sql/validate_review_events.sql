SELECT
    store_seq, event_id, order_id, review_id, score AS review_score,
    CASE
        WHEN coalesce(order_id, '') = '' THEN 'missing_order_id'
        WHEN score IS NULL THEN 'missing_score'
        WHEN score NOT BETWEEN 1 AND 5 THEN 'score_out_of_range'
    END AS reason,
    reason IS NULL AS is_valid
FROM {{flat_events}}
WHERE is_review
