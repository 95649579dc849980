-- uses: typed_items, corrected_fallbacks
SELECT
    receipt_item_id,
    if(i.price <= 1000, i.price, price_fallback) AS price,
    coalesce(i.price > 1000, true) AS price_imputed,
    if(i.quantity <= 50, i.quantity, quantity_fallback) AS quantity,
    coalesce(i.quantity > 50, true) AS quantity_imputed
FROM (SELECT DISTINCT * FROM typed_items) i LEFT JOIN corrected_fallbacks USING (receipt_item_id)
