SELECT
    * EXCLUDE (stem),
    if(contains(file_name, 'iidw_'), 'warehouse_data', 'adhoc_data') AS file_class,
    if(regexp_matches(stem, '^[^0-9]'), stem, 'ii' || stem) AS table_name
FROM (
    SELECT *,
        lower(regexp_replace(replace(replace(file_name, '.csv', ''), '.json', ''), '[ _]', '', 'g'))
            AS stem
    FROM drop_files
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
)
