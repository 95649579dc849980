-- uses: receipt_lines
WITH RECURSIVE item AS (
    SELECT DISTINCT receipt_item_id, retailer_id, upc, price
    FROM receipt_lines
    WHERE retailer_id NOT IN ('', '(null)') AND upc NOT IN ('', '(null)')
        AND price > 0 AND price < 100
), fitted (step, retailer_id, price_index) AS (
    SELECT DISTINCT 0, retailer_id, CAST(1 AS DOUBLE) FROM item
    UNION ALL
    SELECT step + 1, retailer_id, sum(price) / sum(product_level)
    FROM (
        SELECT step, retailer_id, price,
            sum(price) OVER product / sum(price_index) OVER product AS product_level
        FROM item JOIN fitted USING (retailer_id)
        WHERE step < 10
        WINDOW product AS (PARTITION BY upc)
    )
    GROUP BY step, retailer_id
)
SELECT retailer_id, count(*) AS item_count, count(DISTINCT upc) AS product_count, price_index
FROM item JOIN fitted USING (retailer_id)
WHERE step = 10
GROUP BY ALL
