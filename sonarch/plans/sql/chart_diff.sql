-- Each playlist's first valid snapshot against its stored chart.
WITH docs AS (
  SELECT DISTINCT ON (snapshot_id) * FROM playlist_docs WHERE json_valid(body)
),
items AS (
  SELECT snapshot_id, playlist_id, fetched_at,
         unnest(json_transform(body, '{"tracks":{"items":[{"track":{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER","preview_url":"VARCHAR","external_urls":{"spotify":"VARCHAR"},"artists":[{"id":"VARCHAR","name":"VARCHAR"}],"album":{"release_date":"VARCHAR","release_date_precision":"VARCHAR","images":[{"url":"VARCHAR"}]}}}]}}').tracks.items) AS item,
         unnest(generate_series(1, len(json_transform(body, '{"tracks":{"items":[{"track":{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER","preview_url":"VARCHAR","external_urls":{"spotify":"VARCHAR"},"artists":[{"id":"VARCHAR","name":"VARCHAR"}],"album":{"release_date":"VARCHAR","release_date_precision":"VARCHAR","images":[{"url":"VARCHAR"}]}}}]}}').tracks.items))) AS track_rank
  FROM docs
),
prows AS (
  SELECT snapshot_id, playlist_id, fetched_at, track_rank::INTEGER AS track_rank, t.id AS track_id, t.name AS track_name, t.external_urls.spotify AS track_url, t.preview_url AS track_preview_url,
         t.popularity AS track_popularity, t.album.images[len(t.album.images) // 2 + 1].url AS track_image_url,
         TRY_CAST(split_part(t.album.release_date, '-', 1) AS INTEGER) AS track_release_year, t.artists[1].id AS artist_id
  FROM (SELECT *, item.track AS t FROM items) WHERE t IS NOT NULL
),
lists AS (SELECT playlist_id, snapshot_id, track_id, track_rank FROM prows),
snaps AS (
  SELECT playlist_id, snapshot_id, fetched_at,
         lag(snapshot_id) OVER (PARTITION BY playlist_id ORDER BY snapshot_id) AS prev
  FROM docs
  QUALIFY prev IS NULL
),
stored AS (
  SELECT playlist_id, item.track_id AS track_id, item.track_rank AS track_rank, item.status AS status
  FROM (SELECT playlist_id,
               unnest(json_transform(body, '{"items":[{"track_id":"VARCHAR","track_rank":"INTEGER","status":"VARCHAR"}]}').items) AS item
        FROM chart_store WHERE json_valid(body))
),
newl AS (SELECT l.* FROM lists l JOIN snaps s USING (snapshot_id)),
olds AS (
  SELECT s.playlist_id, s.snapshot_id, l.track_id, l.track_rank AS old_rank
  FROM snaps s JOIN lists l ON l.snapshot_id = s.prev
  UNION ALL
  SELECT s.playlist_id, s.snapshot_id, st.track_id, st.track_rank
  FROM snaps s JOIN stored st ON st.playlist_id = s.playlist_id
  WHERE s.prev IS NULL AND st.track_rank IS NOT NULL
),
has_old AS (SELECT DISTINCT snapshot_id FROM olds),
j AS (
  SELECT coalesce(n.snapshot_id, o.snapshot_id) AS snapshot_id, coalesce(n.track_id, o.track_id) AS track_id,
         n.track_rank AS new_rank, o.old_rank
  FROM newl n FULL OUTER JOIN olds o ON n.snapshot_id = o.snapshot_id AND n.track_id = o.track_id
)
SELECT s.playlist_id, j.snapshot_id, j.track_id, j.new_rank::INTEGER AS track_rank, CASE WHEN h.snapshot_id IS NULL THEN 'still'
            WHEN new_rank - old_rank > 0 THEN 'up' WHEN new_rank - old_rank < 0 THEN 'down'
            WHEN new_rank = old_rank THEN 'still' ELSE 'new' END AS status
FROM j JOIN snaps s USING (snapshot_id) LEFT JOIN has_old h USING (snapshot_id)
