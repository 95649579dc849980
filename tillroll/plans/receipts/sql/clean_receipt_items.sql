-- uses: typed_items
SELECT
    *,
    CASE WHEN price IS NULL THEN 'missing' WHEN price > 1000 THEN 'outlier' ELSE 'ok' END
        AS price_status,
    CASE WHEN quantity IS NULL THEN 'missing' WHEN quantity > 50 THEN 'outlier' ELSE 'ok' END
        AS quantity_status
FROM typed_items
