-- uses: receipt_lines, imputed_retailer_upc, imputed_brand_category, imputed_brand
-- uses: imputed_category, imputed_retailer, imputed_demographic, imputed_gender
SELECT line.*,
    coalesce(l1.avg_price, l2.avg_price, l3.avg_price, l4.avg_price,
             l5.avg_price, l6.avg_price, l7.avg_price) AS price_fallback,
    coalesce(l1.avg_quantity, l2.avg_quantity, l3.avg_quantity, l4.avg_quantity,
             l5.avg_quantity, l6.avg_quantity, l7.avg_quantity) AS quantity_fallback,
    [l1.avg_price, l2.avg_price, l3.avg_price, l4.avg_price,
     l5.avg_price, l6.avg_price, l7.avg_price] AS price_choices,
    [l1.avg_quantity, l2.avg_quantity, l3.avg_quantity, l4.avg_quantity,
     l5.avg_quantity, l6.avg_quantity, l7.avg_quantity] AS quantity_choices
FROM receipt_lines line
LEFT JOIN imputed_retailer_upc l1 USING (retailer_id, upc)
LEFT JOIN imputed_brand_category l2 USING (brand_id, primary_category_id)
LEFT JOIN imputed_brand l3 USING (gender, retailer_type, brand_id)
LEFT JOIN imputed_category l4 USING (gender, retailer_type, primary_category_id)
LEFT JOIN imputed_retailer l5 USING (gender, retailer_id)
LEFT JOIN imputed_demographic l6 USING (gender, education, state)
LEFT JOIN imputed_gender l7 USING (gender)
