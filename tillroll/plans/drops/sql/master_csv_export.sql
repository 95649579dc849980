-- uses: consolidate_csv_master, csv_header_schema, csv_files
WITH sizes AS (
    SELECT organization_code, count(*) AS n FROM consolidate_csv_master GROUP BY ALL
), cells AS (
    SELECT organization_code, unnest(column_names) AS column_name, unnest(column_values) AS cell
    FROM consolidate_csv_master
)
SELECT
    organization_code,
    column_name,
    coalesce(n, 0) AS master_rows,
    count(cell) AS filled_count,
    CAST(coalesce(sum(length(cell)), 0) AS BIGINT) AS total_length
FROM (
    SELECT DISTINCT organization_code, unique_name AS column_name
    FROM csv_header_schema JOIN csv_files USING (file_id)
)
LEFT JOIN sizes USING (organization_code)
LEFT JOIN cells USING (organization_code, column_name)
GROUP BY ALL
