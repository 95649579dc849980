-- uses: categorized_items
WITH counted AS (
    SELECT *,
        count(price) OVER (PARTITION BY primary_category_id, price) AS price_count,
        count(quantity) OVER (PARTITION BY primary_category_id, quantity) AS quantity_count
    FROM categorized_items
)
SELECT
    primary_category_id,
    first(price ORDER BY price_count DESC, price) AS mode_price,
    max(price_count) AS price_votes,
    first(quantity ORDER BY quantity_count DESC, quantity) AS mode_quantity,
    max(quantity_count) AS quantity_votes
FROM counted
GROUP BY ALL
