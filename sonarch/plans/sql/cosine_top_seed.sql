-- The 10 valid vectors most cosine-similar to the lowest valid vec_id, itself included.
WITH v AS (SELECT DISTINCT ON (vec_id) * FROM track_vectors),
valid AS (
  SELECT vec_id, track_id, cluster, embedding,
         sqrt(list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
  FROM v
  WHERE embedding IS NOT NULL AND len(embedding) = 7 AND len(list_filter(embedding, lambda x: NOT isfinite(x))) = 0
),
d AS (
  SELECT a.vec_id AS seed_id, b.vec_id AS vec_id, CASE WHEN a.norm * b.norm = 0 THEN 0.0 ELSE list_inner_product(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) / (a.norm * b.norm) END AS cosine
  FROM (SELECT * FROM valid ORDER BY vec_id LIMIT 1) a, valid b
)
SELECT * FROM (
  SELECT seed_id, vec_id, cosine, (row_number() OVER (ORDER BY round(cosine, 6) DESC, vec_id))::INTEGER AS rank FROM d)
WHERE rank <= 10
