-- Tracks store after upserting the latest previewed track lookup per id.
WITH responses AS (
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
trows AS (SELECT * EXCLUDE (entry) FROM trows_all WHERE track_preview_url IS NOT NULL),
incoming AS (
  SELECT track_id, track_name, track_url, track_preview_url, track_popularity, track_image_url, track_release_year, artist_id, fetched_at AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC, position ASC) AS rn
    FROM trows WHERE track_id IS NOT NULL)
  WHERE rn = 1
)
SELECT * FROM track_store WHERE track_id NOT IN (SELECT track_id FROM incoming)
UNION ALL
SELECT * FROM incoming
