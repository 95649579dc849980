-- uses: corrected_fallbacks
SELECT
    receipt_id,
    receipt_item_id,
    if(f.total_price <= 1000, f.total_price,
       sum(if(f.price < 100, f.price, price_fallback)) FILTER (is_item)
           OVER (PARTITION BY receipt_id)) AS total_price,
    coalesce(f.total_price > 1000, true) AS total_imputed,
    CASE WHEN f.price <= 1000 THEN f.price WHEN is_item THEN price_fallback END AS price,
    coalesce(f.price > 1000, is_item) AS price_imputed,
    CASE WHEN f.quantity <= 50 THEN f.quantity WHEN is_item THEN quantity_fallback END AS quantity,
    coalesce(f.quantity > 50, is_item) AS quantity_imputed
FROM (SELECT *, receipt_item_id IS NOT NULL AS is_item FROM corrected_fallbacks) f
