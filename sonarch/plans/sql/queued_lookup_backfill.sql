-- Outcome of every queued track id, and what both stores hold for it after the backfill.
WITH asked AS (
  SELECT id, bool_or(answered) AS answered
  FROM (SELECT len(failures) < 3 AS answered, unnest(requested_ids) AS id FROM lookup_queue)
  WHERE id IS NOT NULL GROUP BY id
),
known AS (
  SELECT record_id, json_transform(body, '{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER","preview_url":"VARCHAR","artists":[{"id":"VARCHAR"}],"album":{"release_date":"VARCHAR"}}') AS t
  FROM service_records WHERE kind = 'track' AND json_valid(body)
),
found AS (SELECT id, answered, record_id, t FROM asked LEFT JOIN known ON record_id = id),
new_tracks AS (
  SELECT t.id AS track_id, t.name AS track_name, t.popularity AS track_popularity,
         TRY_CAST(split_part(t.album.release_date, '-', 1) AS INTEGER) AS track_release_year, t.artists[1].id AS artist_id
  FROM found WHERE answered AND t.preview_url IS NOT NULL
),
tracks AS (
  SELECT track_id, track_name, track_popularity, track_release_year, artist_id FROM track_store
  WHERE track_id NOT IN (SELECT track_id FROM new_tracks)
  UNION ALL SELECT * FROM new_tracks
),
new_artists AS (
  SELECT a.id AS artist_id, a.name AS artist_name, a.popularity AS artist_popularity, a.followers.total AS artist_followers
  FROM (SELECT json_transform(body, '{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER","followers":{"total":"BIGINT"}}') AS a
        FROM service_records WHERE kind = 'artist' AND json_valid(body) AND record_id IN (SELECT artist_id FROM new_tracks))
),
artists AS (
  SELECT artist_id, artist_name, artist_popularity, artist_followers FROM artist_store
  WHERE artist_id NOT IN (SELECT artist_id FROM new_artists)
  UNION ALL SELECT * FROM new_artists
)
SELECT id AS track_id,
       CASE WHEN NOT answered THEN 'failed' WHEN record_id IS NULL THEN 'unknown' WHEN t.preview_url IS NULL THEN 'no_preview' ELSE 'stored' END AS outcome,
       track_name, track_popularity, track_release_year, artist_id, artist_name, artist_popularity, artist_followers
FROM found LEFT JOIN tracks ON tracks.track_id = id LEFT JOIN artists USING (artist_id)
