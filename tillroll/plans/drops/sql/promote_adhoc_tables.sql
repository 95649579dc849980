-- uses: adhoc_cells
SELECT
    table_name,
    organization_code,
    count(DISTINCT file_id) AS files,
    count(DISTINCT (file_id, line_no)) AS row_count,
    count(nullif(cell, '')) AS filled_cells
FROM adhoc_cells
GROUP BY ALL
