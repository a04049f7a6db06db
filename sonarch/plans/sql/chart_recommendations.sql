-- The ten tracks outside each playlist's latest chart that are most similar to the mean of the chart's vectors.
WITH latest AS (
  SELECT DISTINCT ON (playlist_id) playlist_id, body FROM playlist_docs WHERE json_valid(body) ORDER BY playlist_id, snapshot_id DESC
),
chart AS (
  SELECT DISTINCT playlist_id, item.track.id AS track_id
  FROM (SELECT playlist_id, unnest(json_transform(body, '{"tracks":{"items":[{"track":{"id":"VARCHAR"}}]}}').tracks.items) AS item FROM latest)
  WHERE item.track.id IS NOT NULL
),
tracks AS (
  SELECT DISTINCT ON (track_id) track_id, vec_id, embedding::DOUBLE[] AS e FROM track_vectors
  WHERE len(embedding) = 7 AND len(list_filter(embedding, lambda x: isfinite(x))) = 7 ORDER BY track_id, vec_id
),
profiles AS (
  SELECT playlist_id, [avg(e[1]), avg(e[2]), avg(e[3]), avg(e[4]), avg(e[5]), avg(e[6]), avg(e[7])] AS p
  FROM chart JOIN tracks USING (track_id) GROUP BY playlist_id
),
scored AS (
  SELECT playlist_id, vec_id, track_id, sqrt(list_dot_product(p, p)) * sqrt(list_dot_product(e, e)) AS norms, list_dot_product(p, e) AS dot
  FROM profiles, tracks
  WHERE NOT EXISTS (SELECT 1 FROM chart WHERE chart.playlist_id = profiles.playlist_id AND chart.track_id = tracks.track_id)
),
ranked AS (
  SELECT playlist_id, vec_id, track_id, CASE WHEN norms = 0 THEN 0.0 ELSE dot / norms END AS cosine FROM scored
)
SELECT playlist_id, rank::INTEGER AS rank, vec_id, track_id, cosine
FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY round(cosine, 6) DESC, vec_id) AS rank FROM ranked)
WHERE rank <= 10
