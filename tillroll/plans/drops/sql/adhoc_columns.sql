-- uses: csv_headers
SELECT table_name, unnest(list_distinct(first(lowered ORDER BY modified_at, file_id))) AS json_key
FROM csv_headers
WHERE file_class = 'adhoc_data' AND len(header) > 0
GROUP BY table_name
