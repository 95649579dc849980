-- uses: typed_receipts, typed_items
SELECT *,
    CASE WHEN stated_total IS NULL THEN 'no_total'
         WHEN item_count = 0 THEN 'no_items'
         WHEN priced_items < item_count THEN 'incomplete'
         WHEN gap >= 0.01 THEN 'over'
         WHEN gap <= -0.01 THEN 'under'
         ELSE 'match' END AS status
FROM (
    SELECT
        r.id AS receipt_id,
        total_price AS stated_total,
        count(d.receipt_item_id) AS item_count,
        count(*) FILTER (price IS NOT NULL AND quantity IS NOT NULL) AS priced_items,
        sum(CAST(price AS DECIMAL(19, 4)) * quantity) AS items_total,
        stated_total - items_total AS gap
    FROM (SELECT DISTINCT * FROM typed_receipts) r
    LEFT JOIN (SELECT DISTINCT * FROM receiptitemdetails) d ON d.receipt_id = r.id
    LEFT JOIN (SELECT DISTINCT * FROM typed_items) i USING (receipt_item_id)
    GROUP BY r.id, total_price
)
