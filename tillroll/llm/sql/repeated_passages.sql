-- uses: placed_words
WITH windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
           passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_later
    FROM windows
), marked AS (
    SELECT *, bool_or(is_later) OVER behind AS is_removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
