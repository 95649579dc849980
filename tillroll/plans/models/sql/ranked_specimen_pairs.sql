-- uses: complete_specimens
SELECT *,
    CAST(row_number() OVER (PARTITION BY specimen_id ORDER BY squared, neighbour_id) AS INTEGER)
        AS neighbour_rank
FROM (
    SELECT q.specimen_id, q.fold, q.era,
        p.specimen_id AS neighbour_id, p.era AS neighbour_era, p.era_code AS neighbour_code,
        (q.breadth - p.breadth) ** 2 + (q.height - p.height) ** 2
            + (q.depth - p.depth) ** 2 + (q.aperture - p.aperture) ** 2 AS squared
    FROM complete_specimens q JOIN complete_specimens p ON p.fold >= 3 AND p.fold != q.fold
)
QUALIFY neighbour_rank <= 90
