-- uses: csv_header_schema, csv_cells
SELECT
    file_id,
    column_index,
    raw_name,
    CASE WHEN count(line_no) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(coalesce(cell, ''), '[+-]?[0-9]{1,18}')) THEN 'bigint'
         WHEN bool_and(regexp_full_match(coalesce(cell, ''),
             '|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
         WHEN bool_and(lower(coalesce(cell, '')) IN ('true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type,
    count(nullif(cell, '')) AS filled_count,
    count(line_no) - count(nullif(cell, '')) AS missing_count
FROM csv_header_schema LEFT JOIN csv_cells USING (file_id, column_index)
GROUP BY ALL
