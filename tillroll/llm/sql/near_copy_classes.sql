-- uses: lowered_documents
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized AS own JOIN sized AS other USING (shingle)
    WHERE own.doc_id != other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (own.n_shingles + other.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id,
       n_shingles,
       (SELECT min(reached) FROM reachable WHERE doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = sizes.doc_id) AS n_links
FROM sizes
