-- uses: keyed_cells
SELECT
    file_id, line_no, organization_code, file_class,
    list(json_key ORDER BY json_key) AS json_keys, list(cell ORDER BY json_key) AS json_values
FROM keyed_cells
GROUP BY ALL
