-- uses: record_contents
SELECT
    organization_code,
    first(r.file_id ORDER BY modified_at, r.file_id, r.line_no) AS file_id,
    first(r.line_no ORDER BY modified_at, r.file_id, r.line_no) AS line_no,
    column_names,
    column_values,
    count(*) AS copies,
    count(DISTINCT r.file_id) AS files
FROM record_contents r
GROUP BY ALL
