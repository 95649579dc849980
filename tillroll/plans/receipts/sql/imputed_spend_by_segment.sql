-- uses: imputed_lines_corrected, receipt_lines
SELECT
    strftime(created_at - INTERVAL 7 HOUR, '%Y-%m') AS month_mst,
    retailer_type,
    nullif(head.gender, '') AS gender,
    count(*) AS item_count,
    count(DISTINCT receipt_id) AS receipt_count,
    count(DISTINCT customer_id) AS shopper_count,
    coalesce(sum(price * quantity), 0) AS spend,
    coalesce(sum(price * quantity) FILTER (price_imputed OR quantity_imputed), 0) AS imputed_spend
FROM imputed_lines_corrected
JOIN (SELECT DISTINCT receipt_id, customer_id, created_at, retailer_type, gender FROM receipt_lines)
    AS head USING (receipt_id)
WHERE receipt_item_id IS NOT NULL
GROUP BY ALL
