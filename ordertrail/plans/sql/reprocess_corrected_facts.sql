WITH versions AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (store_seq, ingested_at))) AS content FROM {{event_offers}}
)
SELECT
    * EXCLUDE (store_seq, content),
    content IS DISTINCT FROM first_value(content) OVER (PARTITION BY event_id ORDER BY store_seq)
        AS corrected
FROM versions
QUALIFY store_seq = max(store_seq) OVER (PARTITION BY event_id)
