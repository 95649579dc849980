-- uses: ranked_specimen_pairs
SELECT
    specimen_id, k, era AS actual_era, neighbour_era AS predicted_era,
    neighbour_code AS predicted_code, CAST(count(*) AS INTEGER) AS votes
FROM ranked_specimen_pairs JOIN (VALUES (1), (23), (90)) AS sizes (k) ON neighbour_rank <= k
WHERE fold < 3
GROUP BY specimen_id, k, era, neighbour_era, neighbour_code
QUALIFY row_number() OVER (PARTITION BY specimen_id, k ORDER BY votes DESC, neighbour_code) = 1
