-- uses: csv_cells
SELECT
    table_name,
    json_key AS column_name,
    count(*) AS cells,
    count(*) - count(filled) AS missing,
    count(*) FILTER (filled = '(null)') AS sentinels,
    count(DISTINCT filled) AS distinct_values,
    count(*) FILTER (length(filled) > 255) AS over_255,
    CAST(max(length(filled)) AS INTEGER) AS max_length,
    first(filled ORDER BY uses DESC, filled) AS top_value
FROM (
    SELECT *, count(filled) OVER (PARTITION BY table_name, json_key, filled) AS uses
    FROM (SELECT table_name, json_key, nullif(cell, '') AS filled FROM csv_cells)
)
GROUP BY ALL
