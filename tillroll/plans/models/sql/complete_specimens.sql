-- uses: label_first_seen
SELECT *, (specimen_id % 10 + 10) % 10 AS fold
FROM specimens JOIN label_first_seen USING (specimen_id, era)
WHERE list_count([breadth, height, depth, aperture]) = 4
