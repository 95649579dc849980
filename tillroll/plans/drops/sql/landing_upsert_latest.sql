-- uses: csv_files, csv_records
SELECT
    organization_code,
    file_name,
    file_id,
    count(*) OVER same AS deliveries,
    organization_code || '/data/' || file_class || '/' || file_name[:-5] || '.json.gz' AS object_path,
    coalesce(good, 0) AS records
FROM csv_files
LEFT JOIN (SELECT file_id, count(*) AS good FROM csv_records WHERE NOT is_bad GROUP BY ALL)
    USING (file_id)
WINDOW same AS (PARTITION BY organization_code, file_name)
QUALIFY row_number() OVER (same ORDER BY modified_at DESC, file_id DESC) = 1
