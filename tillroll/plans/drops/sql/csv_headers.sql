-- uses: csv_files, csv_lines
SELECT
    f.*,
    h.line_no IS NOT NULL AS has_lines,
    coalesce(h.fields, []) AS header,
    list_transform(coalesce(h.fields, []), lambda name: lower(name)) AS lowered
FROM csv_files f LEFT JOIN csv_lines h ON h.file_id = f.file_id AND h.is_header
