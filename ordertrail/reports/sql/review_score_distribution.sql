SELECT
    date_trunc('month', occurred_at)::DATE AS review_month,
    count(*) AS review_count,
    count(*) FILTER (review_score = 1) AS score_1,
    count(*) FILTER (review_score = 2) AS score_2,
    count(*) FILTER (review_score = 3) AS score_3,
    count(*) FILTER (review_score = 4) AS score_4,
    count(*) FILTER (review_score = 5) AS score_5,
    avg(review_score) AS avg_score
FROM {{sync_fact_reviews}}
GROUP BY review_month
