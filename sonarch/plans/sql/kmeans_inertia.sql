-- Sum of squared distances to the own cluster centroid, per cluster and in total.
WITH v AS (SELECT DISTINCT ON (vec_id) * FROM track_vectors),
valid AS (
  SELECT vec_id, track_id, cluster, embedding,
         sqrt(list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
  FROM v
  WHERE embedding IS NOT NULL AND len(embedding) = 7 AND len(list_filter(embedding, lambda x: NOT isfinite(x))) = 0
),
c AS (
  SELECT cluster, [avg(embedding[1]::DOUBLE), avg(embedding[2]::DOUBLE), avg(embedding[3]::DOUBLE), avg(embedding[4]::DOUBLE),
                   avg(embedding[5]::DOUBLE), avg(embedding[6]::DOUBLE), avg(embedding[7]::DOUBLE)] AS embedding
  FROM valid GROUP BY cluster
),
d AS (
  SELECT a.cluster, list_inner_product(list_transform(generate_series(1, 7), lambda i: a.embedding[i]::DOUBLE - b.embedding[i]),
                                       list_transform(generate_series(1, 7), lambda i: a.embedding[i]::DOUBLE - b.embedding[i])) AS sq
  FROM valid a JOIN c b USING (cluster)
)
SELECT cluster, count(*)::BIGINT AS n_rows, sum(sq) AS inertia FROM d GROUP BY cluster
UNION ALL
SELECT NULL, count(*)::BIGINT, sum(sq) FROM d
