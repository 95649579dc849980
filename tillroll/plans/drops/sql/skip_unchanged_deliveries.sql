-- uses: csv_files
SELECT
    file_id,
    organization_code,
    file_name,
    lag(file_id) OVER same AS previous_file_id,
    CASE WHEN previous_file_id IS NULL THEN 'new'
         WHEN content IS NOT DISTINCT FROM lag(content) OVER same THEN 'skip'
         ELSE 'changed' END AS decision
FROM csv_files
LEFT JOIN (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM drop_lines GROUP BY ALL)
    USING (file_id)
WINDOW same AS (PARTITION BY organization_code, file_name ORDER BY modified_at, file_id)
