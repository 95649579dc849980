-- uses: categorized_items
WITH RECURSIVE trimmed (step, primary_category_id, prices) AS (
    SELECT 0, primary_category_id, list(price)
    FROM (SELECT DISTINCT * FROM categorized_items WHERE price IS NOT NULL)
    GROUP BY primary_category_id
    UNION ALL
    SELECT step + 1, primary_category_id,
        list_filter(prices, lambda p: coalesce(abs(p - centre) <= 3 * nullif(spread, 0), true))
    FROM (SELECT *, list_avg(prices) AS centre, list_stddev_samp(prices) AS spread FROM trimmed)
    WHERE step < 10
)
SELECT
    primary_category_id,
    max(len(prices)) AS item_count,
    CAST(count(DISTINCT len(prices)) - 1 AS INTEGER) AS rounds,
    min(len(prices)) AS kept_items,
    arg_max(list_avg(prices), step) AS avg_price,
    arg_max(list_max(prices), step) AS max_price
FROM trimmed
GROUP BY ALL
