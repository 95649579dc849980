-- uses: csv_files
SELECT DISTINCT
    organization_code,
    file_name,
    file_class,
    organization_code || '/data/' || file_class || '/' AS landing_folder,
    table_name,
    count(DISTINCT file_name) OVER (PARTITION BY table_name) AS names_in_table
FROM csv_files
