-- One row per non-null track item of each distinct, valid playlist document.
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
)
SELECT snapshot_id, playlist_id, track_rank, track_id, track_name, track_url, track_preview_url, track_popularity, track_image_url, track_release_year, artist_id FROM prows
