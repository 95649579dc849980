-- uses: knn_classify
SELECT *,
    test_rows / sum(test_rows) OVER (PARTITION BY k, actual_era) AS share_of_actual,
    sum(if(actual_era = predicted_era, test_rows, 0)) OVER (PARTITION BY k)
        / sum(test_rows) OVER (PARTITION BY k) AS accuracy
FROM (SELECT k, actual_era, predicted_era, count(*) AS test_rows FROM knn_classify GROUP BY ALL)
