SELECT
    retailer_id,
    count(DISTINCT id) AS receipt_count,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT global_product_id) AS product_count
FROM receipts LEFT JOIN receiptitemdetails ON receipt_id = id
GROUP BY ALL
