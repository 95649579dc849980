-- uses: receipt_lines
WITH line AS (
    SELECT DISTINCT * FROM receipt_lines WHERE price IS NOT NULL AND quantity IS NOT NULL
), keyed (fallback_level, keys, price) AS (
    SELECT 'brand_category', [brand_id, primary_category_id], price FROM line
    UNION ALL SELECT 'brand', [gender, retailer_type, brand_id], price FROM line
    UNION ALL SELECT 'category', [gender, retailer_type, primary_category_id], price FROM line
    UNION ALL SELECT 'retailer', [gender, retailer_id], price FROM line
    UNION ALL SELECT 'demographic', [gender, education, state], price FROM line
    UNION ALL SELECT 'gender', [gender], price FROM line
), errors AS (
    SELECT fallback_level,
        (sum(price) OVER peers - price) / nullif(count(*) OVER peers - 1, 0) - price AS miss
    FROM keyed
    WHERE list_count(keys) = len(keys)
    WINDOW peers AS (PARTITION BY fallback_level, keys)
    QUALIFY price <= 1000
)
SELECT
    fallback_level,
    count(miss) AS lines_scored,
    avg(abs(miss)) AS mean_abs_error,
    sqrt(avg(miss * miss)) AS rmse
FROM unnest(['brand_category', 'brand', 'category', 'retailer', 'demographic', 'gender'])
    AS levels (fallback_level)
LEFT JOIN errors USING (fallback_level)
GROUP BY ALL
