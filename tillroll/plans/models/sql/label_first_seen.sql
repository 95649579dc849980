WITH codes AS (
    SELECT era, CAST(row_number() OVER (ORDER BY min(specimen_id)) - 1 AS INTEGER) AS era_code
    FROM specimens
    WHERE era IS NOT NULL
    GROUP BY era
)
SELECT specimen_id, era, era_code FROM specimens LEFT JOIN codes USING (era)
