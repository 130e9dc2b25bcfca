-- The columns that do not depend on the run or on the layout of JSON.
SELECT event_type, occurred_at, source FROM {{transform_order_events}}
UNION ALL
SELECT event_type, occurred_at, source FROM {{transform_review_events}}
