WITH item AS (
    SELECT DISTINCT receipt_item_id, retailer_id, price, quantity
    FROM receiptitemdetails d
    JOIN receipts r ON r.id = d.receipt_id
    LEFT JOIN receiptitems USING (receipt_item_id)
), cell (retailer_id, measure, raw, ceiling) AS (
    SELECT retailer_id, 'price', price, 1000 FROM item
    UNION ALL SELECT retailer_id, 'quantity', quantity, 50 FROM item
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(raw, ' '), '-?[0-9]{1,14}([.][0-9]{1,4})?')
             THEN CAST(trim(raw, ' ') AS DECIMAL(18, 4)) END AS amount
    FROM cell
)
SELECT
    retailer_id,
    measure,
    count(*) AS item_count,
    count(*) FILTER (raw = '(null)') AS sentinels,
    count(*) FILTER (amount IS NULL AND raw IS DISTINCT FROM '(null)') AS other_missing,
    count(*) FILTER (amount > ceiling) AS outliers,
    (sentinels + other_missing + outliers) / item_count AS share_to_impute
FROM typed
GROUP BY retailer_id, measure
