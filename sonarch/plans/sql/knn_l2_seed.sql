-- The 200 nearest valid vectors to the lowest valid vec_id.
WITH v AS (SELECT DISTINCT ON (vec_id) * FROM track_vectors),
valid AS (
  SELECT vec_id, track_id, cluster, embedding,
         sqrt(list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
  FROM v
  WHERE embedding IS NOT NULL AND len(embedding) = 7 AND len(list_filter(embedding, lambda x: NOT isfinite(x))) = 0
),
d AS (
  SELECT a.vec_id AS query_id, b.vec_id AS neighbor_id, list_inner_product(list_transform(generate_series(1, 7), lambda i: a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE), list_transform(generate_series(1, 7), lambda i: a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE)) AS distance
  FROM (SELECT * FROM valid ORDER BY vec_id LIMIT 1) a, valid b
)
SELECT * FROM (
  SELECT query_id, neighbor_id, distance,
         (row_number() OVER (ORDER BY round(distance, 6), neighbor_id))::INTEGER AS rank
  FROM d)
WHERE rank <= 200
