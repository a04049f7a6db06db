-- Size and element-wise mean vector of each cluster of valid vectors.
WITH v AS (SELECT DISTINCT ON (vec_id) * FROM track_vectors),
valid AS (
  SELECT vec_id, track_id, cluster, embedding,
         sqrt(list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
  FROM v
  WHERE embedding IS NOT NULL AND len(embedding) = 7 AND len(list_filter(embedding, lambda x: NOT isfinite(x))) = 0
)
SELECT cluster, count(*)::BIGINT AS n_rows,
       [avg(embedding[1]::DOUBLE), avg(embedding[2]::DOUBLE), avg(embedding[3]::DOUBLE), avg(embedding[4]::DOUBLE),
        avg(embedding[5]::DOUBLE), avg(embedding[6]::DOUBLE), avg(embedding[7]::DOUBLE)] AS centroid
FROM valid GROUP BY cluster
