-- uses: receipt_lines
SELECT gender, retailer_type, brand_id, avg(price) AS avg_price, avg(quantity) AS avg_quantity
FROM receipt_lines
WHERE price IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
