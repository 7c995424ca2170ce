WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), words AS (
    SELECT row_id, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), passages AS MATERIALIZED (
    SELECT *,
           list(word) OVER (
               PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS passage
    FROM words
), windows AS (
    SELECT DISTINCT id AS item_id, passage
    FROM passages
    WHERE is_item AND (len(passage) = 10 OR place = 1)
), stretches AS (
    SELECT row_id, place, passage[:size] AS passage
    FROM passages JOIN (SELECT DISTINCT len(passage) AS size FROM windows) ON size <= len(passage)
    WHERE NOT is_item
), hits AS (
    SELECT row_id, item_id::VARCHAR AS item, unnest(range(place, place + len(passage))) AS place
    FROM stretches JOIN windows USING (passage)
), totals AS (
    SELECT row_id,
           count(DISTINCT place) AS n_hit,
           count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY row_id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_id)
WHERE NOT is_item
