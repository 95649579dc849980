-- uses: typed_receipts
SELECT
    CAST(row_number() OVER (ORDER BY count(DISTINCT r.id) DESC, customer_id) AS INTEGER) AS place,
    customer_id,
    count(DISTINCT r.id) AS count_of_receipts,
    max(total_price) AS max_total_price,
    count(DISTINCT retailer_id) AS retailer_count,
    state
FROM typed_receipts r LEFT JOIN customers c ON c.id = r.customer_id
WHERE customer_id IS NOT NULL
GROUP BY customer_id, state
QUALIFY place <= 10
