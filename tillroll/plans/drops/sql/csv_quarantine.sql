-- uses: csv_records
SELECT
    file_id,
    line_no,
    CASE WHEN fields IS NULL THEN 'misquoted' WHEN is_bad THEN 'too_many_fields'
         ELSE 'too_few_fields' END AS reason,
    CAST(len(header) AS INTEGER) AS expected_fields,
    CAST(len(fields) AS INTEGER) AS found_fields,
    is_bad AS quarantined,
    line_text
FROM csv_records
WHERE len(fields) IS DISTINCT FROM len(header)
