SELECT
    f.*,
    ends_with(file_name, '.csv') AND NOT contains(file_name, '/') AS is_csv,
    count(line_no) AS line_count,
    CAST(coalesce(sum(strlen(line_text) + 1), 0) AS BIGINT) AS size_bytes
FROM drop_files f LEFT JOIN drop_lines USING (file_id)
GROUP BY ALL
