-- uses: record_contents
SELECT DISTINCT
    organization_code,
    'to_be_assigned' AS filetype,
    file_name AS filename,
    file_owner AS file_user,
    regexp_replace(strftime(created_at, '%a %b %d %H:%M:%S %Y'), '^(.{8})0', '\1 ') AS createtime,
    regexp_replace(strftime(modified_at, '%a %b %d %H:%M:%S %Y'), '^(.{8})0', '\1 ') AS modifytime,
    column_names,
    column_values
FROM record_contents
