-- uses: placed_words
WITH windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 8 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), judged AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS is_repeated FROM windows
), marked AS (
    SELECT *, bool_or(is_repeated) OVER behind AS in_repeat
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)
), counted AS (
    SELECT doc_id,
           count(word) AS n_words,
           coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (in_repeat) AS n_repeat_words
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
), lined AS (
    SELECT doc_id,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counted JOIN lined USING (doc_id)
