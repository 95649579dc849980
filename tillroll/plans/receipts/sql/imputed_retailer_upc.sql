-- uses: receipt_lines, mode_price
WITH capped AS (
    SELECT *,
        CASE WHEN price < m.mode_price + 10 THEN price
             WHEN price > m.mode_price + 10 THEN m.mode_price END AS p,
        CASE WHEN quantity < mode_quantity + 10 THEN price
             WHEN quantity > mode_quantity + 10 THEN mode_quantity END AS q
    FROM receipt_lines LEFT JOIN mode_price m USING (primary_category_id)
    WHERE upc IS NOT NULL AND primary_category_id IS NOT NULL
)
SELECT DISTINCT
    retailer_id,
    upc,
    primary_category AS category_name,
    coalesce(avg(p) OVER pair, avg(p) OVER product, avg(p) OVER shop, mode_price) AS avg_price,
    coalesce(avg(q) OVER pair, avg(q) OVER product, avg(q) OVER shop, mode_quantity) AS avg_quantity
FROM capped
WINDOW
    pair AS (PARTITION BY retailer_id, upc),
    product AS (PARTITION BY upc),
    shop AS (PARTITION BY retailer_id)
