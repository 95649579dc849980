-- uses: bmi_line
SELECT patient_id, bmi, progression, intercept + slope * bmi AS predicted, slope, intercept
FROM (
    SELECT *, (SELECT slope FROM bmi_line) AS slope, (SELECT intercept FROM bmi_line) AS intercept
    FROM patients
)
WHERE isfinite(bmi) AND isfinite(progression) AND (patient_id % 10 + 10) % 10 < 3
