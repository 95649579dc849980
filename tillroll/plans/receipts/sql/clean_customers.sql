SELECT *, CAST(2025 - year(birth_date) AS INTEGER) AS age
FROM (
    SELECT
        id AS customer_id,
        nullif(gender, '') AS gender,
        nullif(education, '') AS education,
        state,
        CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND birth_date NOT LIKE '0000%'
             THEN try_cast(birth_date AS DATE) END AS birth_date
    FROM customers
)
