WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id,
           doc_id,
           dense_rank() OVER (ORDER BY doc_id NULLS LAST) AS doc_rank,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, doc_rank, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *,
           string_agg(word, ' ') OVER (
               PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           ) AS passage
    FROM words
), judged AS (
    SELECT row_id, word, place,
           place + 49 <= n_words AND min(doc_rank) OVER (PARTITION BY passage) < doc_rank AS repeats
    FROM windows
), kept AS (
    SELECT *
    FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 49 PRECEDING)
), rest AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM kept
    GROUP BY row_id
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (row_id)
