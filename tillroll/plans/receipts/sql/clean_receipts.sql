-- uses: typed_receipts
SELECT
    id AS receipt_id, customer_id, retailer_id, total_price,
    created_at AS created_at_utc, created_at - INTERVAL 7 HOUR AS created_at_mst
FROM typed_receipts
