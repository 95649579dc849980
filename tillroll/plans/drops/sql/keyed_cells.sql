-- uses: csv_cells
SELECT * FROM csv_cells
QUALIFY column_index = max(column_index) OVER (PARTITION BY file_id, line_no, json_key)
