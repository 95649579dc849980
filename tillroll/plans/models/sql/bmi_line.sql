SELECT
    count(*) AS train_rows,
    if(count(DISTINCT bmi) > 1, regr_slope(progression, bmi), NULL) AS slope,
    if(count(DISTINCT bmi) > 1, regr_intercept(progression, bmi), NULL) AS intercept
FROM patients
WHERE isfinite(bmi) AND isfinite(progression) AND (patient_id % 10 + 10) % 10 >= 3
