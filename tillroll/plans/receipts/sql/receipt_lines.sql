-- uses: typed_receipts, typed_items, clean_customers
SELECT
    r.id AS receipt_id, r.customer_id, c.gender, born.birth_date, c.education, c.state,
    r.retailer_id, shop.retailer_type, r.total_price, r.created_at,
    d.receipt_item_id, d.global_product_id AS upc, d.brand_id, brand.name AS brand_name,
    d.primary_category_id, coarse.name AS primary_category, middle.name AS secondary_category,
    fine.name AS tertiary_category, i.price, i.quantity
FROM typed_receipts r
LEFT JOIN receiptitemdetails d ON d.receipt_id = r.id
LEFT JOIN typed_items i ON i.receipt_item_id = d.receipt_item_id
LEFT JOIN customers c ON c.id = r.customer_id
LEFT JOIN clean_customers born ON born.customer_id = r.customer_id
LEFT JOIN retailers shop ON format('{}', shop.id) = r.retailer_id
LEFT JOIN brands brand ON format('{}', brand.id) = d.brand_id
LEFT JOIN productcategories coarse ON format('{}', coarse.id) = d.primary_category_id
LEFT JOIN productcategories middle ON format('{}', middle.id) = d.secondary_category_id
LEFT JOIN productcategories fine ON format('{}', fine.id) = d.tertiary_category_id
