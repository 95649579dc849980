-- uses: csv_headers
WITH RECURSIVE naming (file_id, header, chosen, suffix) AS (
    SELECT file_id, header, CAST([] AS VARCHAR[]), '' FROM csv_headers
    UNION ALL
    SELECT file_id, header,
        if(is_taken, chosen, list_append(chosen, attempt)), if(is_taken, suffix || 'a', '')
    FROM (
        SELECT *, list_contains(list_transform(chosen, lambda n: lower(n)), lower(attempt)) AS is_taken
        FROM (
            SELECT *,
                coalesce(nullif(header[len(chosen) + 1], ''), 'Unnamed: ' || len(chosen)) || suffix
                    AS attempt
            FROM naming
            WHERE len(chosen) < len(header)
        )
    )
)
SELECT
    file_id,
    CAST(unnest(range(len(header))) AS INTEGER) AS column_index,
    unnest(header) AS raw_name,
    lower(unnest(header)) AS json_key,
    unnest(chosen) AS unique_name
FROM naming
WHERE len(chosen) = len(header)
