-- uses: typed_receipts
SELECT customer_id, max(total_price) AS max_total_price FROM typed_receipts GROUP BY ALL
