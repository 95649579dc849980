-- uses: receipts_per_customer
SELECT customer_id FROM receipts_per_customer WHERE count_of_receipts >= 3
