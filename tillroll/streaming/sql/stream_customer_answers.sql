-- uses: receipts_per_customer, max_receipt_per_customer, customer_retailers_table
SELECT c.customer_id, count_of_receipts, count_of_receipts >= 3 AS three_plus, max_total_price,
    retail_ids
FROM receipts_per_customer c
JOIN max_receipt_per_customer m ON m.customer_id IS NOT DISTINCT FROM c.customer_id
JOIN customer_retailers_table r ON r.customer_id IS NOT DISTINCT FROM c.customer_id
