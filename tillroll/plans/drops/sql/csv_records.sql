-- uses: csv_headers, csv_lines
SELECT h.*, line_no, line_text, fields, fields IS NULL OR len(fields) > len(header) AS is_bad
FROM csv_headers h JOIN csv_lines USING (file_id)
WHERE NOT is_header
