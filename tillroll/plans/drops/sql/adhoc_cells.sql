-- uses: adhoc_columns, csv_records, keyed_cells
SELECT r.table_name, r.organization_code, file_id, line_no, json_key, cell
FROM csv_records r
JOIN adhoc_columns USING (table_name)
LEFT JOIN keyed_cells USING (file_id, line_no, json_key)
WHERE r.file_class = 'adhoc_data' AND NOT r.is_bad
