WITH cells (table_name, column_name, raw) AS (
    SELECT 'receipts', 'total_price', total_price FROM receipts
    UNION ALL SELECT 'receiptitems', 'price', price FROM receiptitems
    UNION ALL SELECT 'receiptitems', 'quantity', quantity FROM receiptitems
), typed AS (
    SELECT *, true AS stored,
        CASE WHEN regexp_full_match(trim(raw, ' '), '-?[0-9]{1,14}([.][0-9]{1,4})?')
             THEN CAST(trim(raw, ' ') AS DECIMAL(18, 4)) END AS amount
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(stored) AS row_count,
    count(stored) - count(raw) AS already_null,
    count(*) FILTER (raw = '(null)') AS sentinels,
    count(amount) AS amounts,
    count(*) FILTER (raw != '(null)' AND amount IS NULL) AS unreadable,
    count(stored) - count(amount) AS nulls_after,
    CAST(sum(amount) AS DECIMAL(28, 4)) AS amount_sum
FROM (
    VALUES ('receipts', 'total_price'), ('receiptitems', 'price'), ('receiptitems', 'quantity')
) AS wanted (table_name, column_name)
LEFT JOIN typed USING (table_name, column_name)
GROUP BY ALL
