-- uses: typed_receipts
SELECT
    CAST(created_at - INTERVAL 7 HOUR AS DATE) AS day_mst,
    retailer_id,
    count(*) AS receipt_count,
    count(*) FILTER (coalesce(total_price > 1000, true)) AS totals_to_impute,
    CAST(coalesce(sum(total_price) FILTER (total_price <= 1000), 0) AS DECIMAL(28, 4))
        AS trusted_total
FROM (SELECT DISTINCT * FROM typed_receipts)
GROUP BY ALL
