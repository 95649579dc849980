-- uses: csv_headers, csv_records
WITH judged AS (
    SELECT h.file_id, h.table_name, h.modified_at, count(line_no) AS n,
        CASE WHEN NOT h.has_lines THEN 'empty'
             WHEN len(h.header) > 0 AND n = count(*) FILTER (len(fields) = len(h.header))
             THEN 'loaded' ELSE 'failed' END AS status
    FROM csv_headers h LEFT JOIN csv_records r USING (file_id)
    GROUP BY h.file_id, h.table_name, h.modified_at, h.has_lines, h.header
), newest AS (
    SELECT table_name, file_id AS newest_id, n AS table_rows FROM judged WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY modified_at DESC, file_id DESC) = 1
)
SELECT
    file_id, table_name, status, if(status = 'loaded', n, 0) AS records_inserted,
    coalesce(file_id = newest_id, false) AS is_current, table_rows
FROM judged LEFT JOIN newest USING (table_name)
