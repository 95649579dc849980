-- uses: typed_items
SELECT DISTINCT
    receipt_item_id, receipt_id, global_product_id AS upc, brand_id, primary_category_id,
    price, quantity
FROM receiptitemdetails JOIN typed_items USING (receipt_item_id)
