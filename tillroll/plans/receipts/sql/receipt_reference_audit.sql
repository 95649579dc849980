WITH uses (table_name, column_name, key, matched) AS (
    SELECT 'receipts', 'customer_id', format('{}', customer_id),
        customer_id IN (SELECT id FROM customers)
    FROM receipts
    UNION ALL
    SELECT 'receipts', 'retailer_id', format('{}', retailer_id),
        retailer_id IN (SELECT format('{}', id) FROM retailers)
    FROM receipts
    UNION ALL
    SELECT 'receiptitemdetails', 'receipt_id', format('{}', receipt_id),
        receipt_id IN (SELECT id FROM receipts)
    FROM receiptitemdetails
    UNION ALL
    SELECT 'receiptitemdetails', 'receipt_item_id', format('{}', receipt_item_id),
        receipt_item_id IN (SELECT receipt_item_id FROM receiptitems)
    FROM receiptitemdetails
    UNION ALL
    SELECT 'receiptitemdetails', 'brand_id', format('{}', brand_id),
        brand_id IN (SELECT format('{}', id) FROM brands)
    FROM receiptitemdetails
    UNION ALL
    SELECT 'receiptitemdetails', 'primary_category_id', format('{}', primary_category_id),
        primary_category_id IN (SELECT format('{}', id) FROM productcategories)
    FROM receiptitemdetails
    UNION ALL
    SELECT 'receiptitemdetails', 'secondary_category_id', format('{}', secondary_category_id),
        secondary_category_id IN (SELECT format('{}', id) FROM productcategories)
    FROM receiptitemdetails
    UNION ALL
    SELECT 'receiptitemdetails', 'tertiary_category_id', format('{}', tertiary_category_id),
        tertiary_category_id IN (SELECT format('{}', id) FROM productcategories)
    FROM receiptitemdetails
    UNION ALL
    SELECT 'receiptitems', 'receipt_item_id', format('{}', receipt_item_id),
        receipt_item_id IN (SELECT receipt_item_id FROM receiptitemdetails)
    FROM receiptitems
), wanted (table_name, column_name) AS (
    SELECT 'receipts', unnest(['customer_id', 'retailer_id'])
    UNION ALL
    SELECT 'receiptitemdetails', unnest(['receipt_id', 'receipt_item_id', 'brand_id',
        'primary_category_id', 'secondary_category_id', 'tertiary_category_id'])
    UNION ALL
    SELECT 'receiptitems', 'receipt_item_id'
)
SELECT
    table_name,
    column_name,
    count(uses.table_name) - count(key) AS null_rows,
    count(key) FILTER (matched) AS matched_rows,
    count(key) FILTER (NOT matched) AS unmatched_rows,
    count(DISTINCT key) FILTER (NOT matched) AS unmatched_keys
FROM wanted LEFT JOIN uses USING (table_name, column_name)
GROUP BY ALL
