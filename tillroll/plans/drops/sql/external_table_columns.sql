-- uses: csv_headers
SELECT
    organization_code,
    organization_code || '/ddl_files/'
        || translate(replace(replace(file_name, '.csv', ''), '.json', ''), ' _', '')
        || '_athena_ddl.txt' AS ddl_path,
    file_id,
    table_name,
    organization_code || '/data/' || file_class || '/' AS landing_folder,
    list_filter(lowered, lambda name, place: list_position(lowered, name) = place) AS column_names
FROM csv_headers
WHERE len(header) > 0
QUALIFY row_number() OVER (
    PARTITION BY organization_code, ddl_path ORDER BY modified_at DESC, file_id DESC) = 1
