WITH usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v, (vec_id % 10 + 10) % 10 < 3 AS is_test
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), ranked AS (
    SELECT q.vec_id, q.label AS actual_label, p.label AS predicted_label,
        row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.v, p.v), p.vec_id) AS place
    FROM usable q JOIN usable p ON q.is_test AND NOT p.is_test
)
SELECT vec_id, k, actual_label, predicted_label, CAST(count(*) AS INTEGER) AS votes
FROM ranked JOIN (VALUES (1), (23), (90)) AS sizes (k) ON place <= k
GROUP BY vec_id, k, actual_label, predicted_label
QUALIFY row_number() OVER (PARTITION BY vec_id, k ORDER BY votes DESC, predicted_label) = 1
