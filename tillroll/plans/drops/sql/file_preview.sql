-- uses: csv_records
SELECT
    file_id,
    CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS INTEGER) AS preview_no,
    line_no,
    header AS column_names,
    list_resize(fields, len(header)) AS column_values
FROM csv_records
WHERE NOT is_bad
QUALIFY preview_no <= 5
