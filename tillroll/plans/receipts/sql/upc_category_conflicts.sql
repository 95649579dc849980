WITH filing AS (
    SELECT retailer_id, global_product_id AS upc, primary_category_id AS category,
        count(DISTINCT receipt_item_id) AS n
    FROM receiptitemdetails d JOIN receipts r ON r.id = d.receipt_id
    WHERE retailer_id IS NOT NULL AND upc IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT
    retailer_id,
    upc,
    list(category ORDER BY category) AS category_ids,
    CAST(sum(n) AS BIGINT) AS item_count,
    first(category ORDER BY n DESC, category) AS main_category_id,
    item_count - max(n) AS other_items
FROM filing
GROUP BY retailer_id, upc
HAVING count(*) > 1
