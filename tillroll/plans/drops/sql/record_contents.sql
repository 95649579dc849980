-- uses: csv_cells, csv_header_schema
SELECT
    organization_code, file_id, line_no, file_name, file_owner, created_at, modified_at,
    coalesce(list(unique_name ORDER BY unique_name) FILTER (cell != ''), []) AS column_names,
    coalesce(list(cell ORDER BY unique_name) FILTER (cell != ''), []) AS column_values
FROM csv_cells JOIN csv_header_schema USING (file_id, column_index)
GROUP BY ALL
