-- Distinct first-artist ids of playlist rows and previewed track lookups.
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
responses AS (
  SELECT DISTINCT ON (response_id) * FROM lookup_responses
  WHERE endpoint = 'tracks' AND status = 200 AND json_valid(body)
),
entries AS (
  SELECT response_id, request_id, fetched_at,
         unnest(json_transform(body, '{"tracks":[{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER","preview_url":"VARCHAR","external_urls":{"spotify":"VARCHAR"},"artists":[{"id":"VARCHAR","name":"VARCHAR"}],"album":{"release_date":"VARCHAR","release_date_precision":"VARCHAR","images":[{"url":"VARCHAR"}]}}]}').tracks) AS e,
         unnest(generate_series(1, len(json_transform(body, '{"tracks":[{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER","preview_url":"VARCHAR","external_urls":{"spotify":"VARCHAR"},"artists":[{"id":"VARCHAR","name":"VARCHAR"}],"album":{"release_date":"VARCHAR","release_date_precision":"VARCHAR","images":[{"url":"VARCHAR"}]}}]}').tracks)))::INTEGER AS position
  FROM responses
),
trows_all AS (
  SELECT response_id, fetched_at, position, t.id AS track_id, t.name AS track_name, t.external_urls.spotify AS track_url, t.preview_url AS track_preview_url,
         t.popularity AS track_popularity, t.album.images[len(t.album.images) // 2 + 1].url AS track_image_url,
         TRY_CAST(split_part(t.album.release_date, '-', 1) AS INTEGER) AS track_release_year, t.artists[1].id AS artist_id, t AS entry FROM (SELECT *, e AS t FROM entries) WHERE t IS NOT NULL
),
trows AS (SELECT * EXCLUDE (entry) FROM trows_all WHERE track_preview_url IS NOT NULL)
SELECT DISTINCT artist_id FROM (SELECT artist_id FROM prows UNION ALL SELECT artist_id FROM trows) WHERE artist_id IS NOT NULL
