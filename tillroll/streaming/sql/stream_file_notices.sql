-- uses: csv_files, csv_records
SELECT
    file_id, f.organization_code, f.file_name,
    CASE WHEN file_id NOT IN (SELECT file_id FROM csv_files) THEN 'ignored'
         WHEN count(line_no) = 0 THEN 'empty'
         WHEN bool_or(is_bad) THEN 'faulty'
         ELSE 'complete' END AS status,
    count(*) FILTER (NOT is_bad) AS good_records,
    count(*) FILTER (is_bad) AS bad_records
FROM drop_files f LEFT JOIN csv_records USING (file_id)
GROUP BY file_id, f.organization_code, f.file_name
