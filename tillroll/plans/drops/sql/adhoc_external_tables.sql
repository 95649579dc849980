-- uses: adhoc_columns, adhoc_cells
SELECT
    table_name,
    json_key AS column_name,
    count(line_no) AS row_count,
    count(line_no) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    max(cell) AS max_value
FROM adhoc_columns LEFT JOIN adhoc_cells USING (table_name, json_key)
GROUP BY ALL
