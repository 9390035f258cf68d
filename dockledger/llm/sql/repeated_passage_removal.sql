-- Every 13-word window is compared as text, with no anchors and no hashes.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT row_id, doc_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT row_id, place, word,
           place + 12 <= n_words
               AND coalesce(doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeated
    FROM windows
), covered AS (
    SELECT row_id, place, word, bool_or(repeated) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
), kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM covered
    WHERE NOT removed
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_id)
