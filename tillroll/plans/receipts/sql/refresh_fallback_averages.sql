-- uses: receipt_lines
WITH line AS (
    SELECT * FROM receipt_lines WHERE price IS NOT NULL AND quantity IS NOT NULL
), keyed AS (
    SELECT 'brand_category' AS fallback_level, brand_id, primary_category_id, price, quantity
    FROM line
    UNION ALL BY NAME
    SELECT 'brand' AS fallback_level, gender, retailer_type, brand_id, price, quantity
    FROM line
    UNION ALL BY NAME
    SELECT 'category' AS fallback_level, gender, retailer_type, primary_category_id, price, quantity
    FROM line
    UNION ALL BY NAME
    SELECT 'retailer' AS fallback_level, gender, retailer_id, price, quantity
    FROM line
    UNION ALL BY NAME
    SELECT 'demographic' AS fallback_level, gender, education, state, price, quantity
    FROM line
    UNION ALL BY NAME
    SELECT 'gender' AS fallback_level, gender, price, quantity
    FROM line
)
SELECT
    fallback_level, gender, education, state, retailer_type, retailer_id, brand_id,
    primary_category_id, count(*) AS line_count, avg(price) AS avg_price,
    avg(quantity) AS avg_quantity
FROM keyed
GROUP BY ALL
