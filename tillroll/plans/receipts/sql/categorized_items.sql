-- uses: typed_items
SELECT receipt_item_id, primary_category_id, price, quantity
FROM receiptitemdetails JOIN typed_items USING (receipt_item_id)
WHERE primary_category_id IS NOT NULL
