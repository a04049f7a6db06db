-- Cosine of each valid vector with the next higher valid vec_id.
WITH v AS (SELECT DISTINCT ON (vec_id) * FROM track_vectors),
valid AS (
  SELECT vec_id, track_id, cluster, embedding,
         sqrt(list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
  FROM v
  WHERE embedding IS NOT NULL AND len(embedding) = 7 AND len(list_filter(embedding, lambda x: NOT isfinite(x))) = 0
),
p AS (
  SELECT row_number() OVER (ORDER BY vec_id)::BIGINT AS position, vec_id AS id_a,
         lead(vec_id) OVER (ORDER BY vec_id) AS id_b
  FROM valid
)
SELECT p.position, p.id_a, p.id_b, CASE WHEN a.norm * b.norm = 0 THEN 0.0 ELSE list_inner_product(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) / (a.norm * b.norm) END AS cosine
FROM p JOIN valid a ON a.vec_id = p.id_a JOIN valid b ON b.vec_id = p.id_b
