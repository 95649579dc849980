-- uses: lowered_documents
WITH phrases (phrase, label) AS (
    VALUES ('under the mit license', 'mit'),
           ('apache license version 2', 'apache-2'),
           ('cc by nc', 'cc-by-nc')
), split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_documents
), windows AS (
    SELECT doc_id, place - 1 AS start, string_agg(word, ' ') OVER ahead AS wording
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), found AS (
    SELECT * FROM windows JOIN phrases ON starts_with(wording || ' ', phrase || ' ')
)
SELECT doc_id,
       max(len(words)) AS n_words,
       count(label) AS n_base,
       min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
