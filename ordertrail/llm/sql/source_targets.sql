-- The rate is the words per unit of weight. Sources fill up in the order of their size per weight,
-- and the true rate is the highest that any number of full sources gives.
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
),
rates AS (
    SELECT
        (2 * sum(source_size) OVER unfilled - 0.5 * sum(source_size) OVER ())::DOUBLE
        / sum(weight) OVER unfilled AS rate
    FROM sources
    WINDOW unfilled AS (ORDER BY source_size / weight DESC)
)
SELECT
    doc_id,
    size,
    source_size,
    least(2 * source_size, weight * (SELECT max(rate) FROM rates))::DOUBLE AS target
FROM sizes
JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
