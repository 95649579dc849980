WITH reading AS (
    SELECT feature, x, progression AS y, (patient_id % 10 + 10) % 10 < 3 AS is_test
    FROM (UNPIVOT patients ON COLUMNS(* EXCLUDE (patient_id, progression)) INTO NAME feature VALUE x)
    WHERE isfinite(x) AND isfinite(progression)
), fit AS (
    SELECT feature, count(x) AS train_rows,
        if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
        if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
    FROM unnest(['age', 'sex', 'bmi', 'pressure', 'serum_1', 'serum_2', 'serum_3', 'serum_4',
                 'serum_5', 'serum_6']) AS features (feature)
    LEFT JOIN (SELECT * FROM reading WHERE NOT is_test) USING (feature)
    GROUP BY ALL
)
SELECT
    feature, train_rows, count(x) AS test_rows, slope, intercept,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS test_rmse,
    1 - test_rmse ** 2 / nullif(var_pop(y), 0) AS test_r2
FROM fit LEFT JOIN (SELECT * FROM reading WHERE is_test) USING (feature)
GROUP BY feature, train_rows, slope, intercept
