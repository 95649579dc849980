-- uses: lines_with_fallbacks, receipt_total_imputed
SELECT
    c.id AS customer_id,
    nullif(line.gender, '') AS gender,
    CAST(2025 - year(line.birth_date) AS INTEGER) AS age,
    nullif(line.education, '') AS education,
    line.state,
    shop.id AS retailer_id,
    line.retailer_type,
    receipt_id,
    total.total_price,
    total.total_imputed,
    created_at - INTERVAL 7 HOUR AS created_at_mst,
    receipt_item_id, primary_category, secondary_category, tertiary_category, brand_name, upc,
    if(line.price <= 1000, line.price, price_fallback) AS price,
    coalesce(line.price > 1000, true) AS price_imputed,
    if(line.quantity <= 50, line.quantity, quantity_fallback) AS quantity,
    coalesce(line.quantity > 50, true) AS quantity_imputed
FROM lines_with_fallbacks line
JOIN receipt_total_imputed total USING (receipt_id)
LEFT JOIN customers c ON c.id = line.customer_id
LEFT JOIN retailers shop ON format('{}', shop.id) = line.retailer_id
