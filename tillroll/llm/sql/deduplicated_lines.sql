WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), placed AS (
    SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS is_filled
    FROM (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split)
), windows AS (
    SELECT doc_id, place AS first_line, max(place) OVER ahead AS last_line,
           list(line) OVER ahead AS lines
    FROM placed
    WHERE is_filled
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT * FROM windows
    WHERE len(lines) = 3
    QUALIFY row_number() OVER (PARTITION BY lines ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS place, true AS is_cut
    FROM later
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_cut IS NULL), '')
       END AS text,
       count(*) FILTER (is_filled) AS n_lines,
       count(*) FILTER (is_filled AND is_cut) AS n_removed
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
