-- uses: csv_headers
SELECT
    file_id, previous_file_id, organization_code, file_name,
    list_sort(list_distinct(list_filter(lowered, lambda n: NOT list_contains(earlier, n)))) AS added,
    list_sort(list_distinct(list_filter(earlier, lambda n: NOT list_contains(lowered, n)))) AS removed
FROM (
    SELECT *, lag(file_id) OVER same AS previous_file_id, lag(lowered) OVER same AS earlier
    FROM csv_headers
    WHERE len(header) > 0
    WINDOW same AS (PARTITION BY organization_code, file_name ORDER BY modified_at, file_id)
)
WHERE lowered != earlier
