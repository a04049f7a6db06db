-- Every valid vector in the cluster of each cluster's lowest valid vec_id.
WITH v AS (SELECT DISTINCT ON (vec_id) * FROM track_vectors),
valid AS (
  SELECT vec_id, track_id, cluster, embedding,
         sqrt(list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
  FROM v
  WHERE embedding IS NOT NULL AND len(embedding) = 7 AND len(list_filter(embedding, lambda x: NOT isfinite(x))) = 0
),
seeds AS (SELECT cluster, min(vec_id) AS seed_id FROM valid GROUP BY cluster)
SELECT s.seed_id, v.vec_id, v.cluster FROM valid v JOIN seeds s USING (cluster)
