-- uses: lines_with_fallbacks
WITH fills (receipt_id, measure, original, choices, filled) AS (
    SELECT receipt_id, 'price', price, price_choices, price_fallback
    FROM lines_with_fallbacks WHERE coalesce(price > 1000, true)
    UNION ALL
    SELECT receipt_id, 'quantity', quantity, quantity_choices, quantity_fallback
    FROM lines_with_fallbacks WHERE coalesce(quantity > 50, true)
)
SELECT
    measure,
    if(original IS NULL, 'missing', 'outlier') AS reason,
    if(filled IS NULL, 'none',
       ['retailer_upc', 'brand_category', 'brand', 'category', 'retailer', 'demographic', 'gender']
           [list_position(choices, filled)]) AS fallback_level,
    count(*) AS report_rows,
    count(DISTINCT receipt_id) AS receipt_count,
    avg(filled) AS mean_filled
FROM fills
GROUP BY ALL
