-- uses: typed_items
WITH item AS (
    SELECT DISTINCT receipt_item_id, primary_category_id, if(price <= 1000, price, NULL) AS trusted
    FROM receiptitemdetails LEFT JOIN typed_items USING (receipt_item_id)
), training AS (
    SELECT * FROM item WHERE trusted IS NOT NULL AND (receipt_item_id % 10 + 10) % 10 >= 3
)
SELECT
    receipt_item_id,
    if(trusted IS NULL, 'fill', 'test') AS item_role,
    trusted AS actual_price,
    CAST(coalesce(usual, (SELECT median(trusted) FROM training)) AS DOUBLE) AS predicted_price
FROM item
ANTI JOIN training USING (receipt_item_id)
LEFT JOIN (SELECT primary_category_id, median(trusted) AS usual FROM training GROUP BY ALL)
    USING (primary_category_id)
