-- uses: ranked_specimen_pairs
SELECT specimen_id, neighbour_rank, neighbour_id, neighbour_era, sqrt(squared) AS distance
FROM ranked_specimen_pairs
WHERE fold < 3 AND neighbour_rank <= 23
