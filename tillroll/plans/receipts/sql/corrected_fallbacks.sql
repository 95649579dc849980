-- uses: receipt_lines, categorized_items
WITH counted AS (
    SELECT *,
        count(price) OVER (PARTITION BY primary_category_id, price) AS price_count,
        count(quantity) OVER (PARTITION BY primary_category_id, quantity) AS quantity_count
    FROM (SELECT DISTINCT * FROM categorized_items)
), modes AS (
    SELECT primary_category_id,
        first(price ORDER BY price_count DESC, price) AS usual_price,
        first(quantity ORDER BY quantity_count DESC, quantity) AS usual_quantity
    FROM counted
    GROUP BY ALL
), line AS (
    SELECT DISTINCT * FROM receipt_lines
), capped AS (
    SELECT retailer_id, upc,
        if(price - usual_price >= 10, usual_price, price) AS p,
        if(quantity - usual_quantity >= 10, usual_quantity, quantity) AS q
    FROM line LEFT JOIN modes USING (primary_category_id)
    WHERE upc IS NOT NULL AND primary_category_id IS NOT NULL
), l1 AS (
    SELECT DISTINCT retailer_id, upc,
        coalesce(avg(p) OVER pair, avg(p) OVER product, avg(p) OVER shop) AS p,
        coalesce(avg(q) OVER pair, avg(q) OVER product, avg(q) OVER shop) AS q
    FROM capped
    WINDOW
        pair AS (PARTITION BY retailer_id, upc),
        product AS (PARTITION BY upc),
        shop AS (PARTITION BY retailer_id)
), whole AS (
    SELECT * FROM line WHERE price IS NOT NULL AND quantity IS NOT NULL
), l2 AS (
    SELECT brand_id, primary_category_id, avg(price) AS p, avg(quantity) AS q
    FROM whole GROUP BY ALL
), l3 AS (
    SELECT gender, retailer_type, brand_id, avg(price) AS p, avg(quantity) AS q
    FROM whole GROUP BY ALL
), l4 AS (
    SELECT gender, retailer_type, primary_category_id, avg(price) AS p, avg(quantity) AS q
    FROM whole GROUP BY ALL
), l5 AS (
    SELECT gender, retailer_id, avg(price) AS p, avg(quantity) AS q
    FROM whole GROUP BY ALL
), l6 AS (
    SELECT gender, education, state, avg(price) AS p, avg(quantity) AS q
    FROM whole GROUP BY ALL
), l7 AS (
    SELECT gender, avg(price) AS p, avg(quantity) AS q
    FROM whole GROUP BY ALL
)
SELECT line.*,
    coalesce(l1.p, l2.p, l3.p, l4.p, l5.p, l6.p, l7.p) AS price_fallback,
    coalesce(l1.q, l2.q, l3.q, l4.q, l5.q, l6.q, l7.q) AS quantity_fallback
FROM line
LEFT JOIN l1 USING (retailer_id, upc)
LEFT JOIN l2 USING (brand_id, primary_category_id)
LEFT JOIN l3 USING (gender, retailer_type, brand_id)
LEFT JOIN l4 USING (gender, retailer_type, primary_category_id)
LEFT JOIN l5 USING (gender, retailer_id)
LEFT JOIN l6 USING (gender, education, state)
LEFT JOIN l7 USING (gender)
