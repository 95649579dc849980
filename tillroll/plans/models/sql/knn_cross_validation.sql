-- uses: ranked_specimen_pairs, complete_specimens
WITH sizes AS (
    SELECT CAST(unnest(range(1, 91)) AS INTEGER) AS k, count(*) AS scored
    FROM complete_specimens WHERE fold >= 3
), verdicts AS (
    SELECT k, era = neighbour_era AS is_right
    FROM ranked_specimen_pairs JOIN sizes ON neighbour_rank <= k
    WHERE fold >= 3
    GROUP BY specimen_id, k, era, neighbour_era, neighbour_code
    QUALIFY row_number() OVER (PARTITION BY specimen_id, k ORDER BY count(*) DESC, neighbour_code) = 1
)
SELECT
    k, scored, count(*) FILTER (is_right) AS correct, correct / scored AS accuracy,
    row_number() OVER (ORDER BY correct DESC, k) = 1 AS is_best
FROM sizes LEFT JOIN verdicts USING (k)
WHERE scored > 0
GROUP BY k, scored
