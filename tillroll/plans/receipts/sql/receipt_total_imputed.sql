-- uses: lines_with_fallbacks
SELECT *,
    CASE coalesce(sign(stated_total - 1000), 1) WHEN 1 THEN line_sum WHEN -1 THEN stated_total END
        AS total_price,
    stated_total IS NULL AS total_imputed
FROM (
    SELECT
        receipt_id,
        total_price AS stated_total,
        count(*) AS report_rows,
        sum(if(price < 100, price, price_fallback)) AS line_sum
    FROM lines_with_fallbacks
    GROUP BY ALL
)
