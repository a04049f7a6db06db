-- The artist id that most tracks of each catalog artist name are linked to, or a track to look up.
WITH links AS (
  SELECT t.id AS track_id, t.artists[1].id AS artist_id FROM (
    SELECT unnest(json_transform(body, '{"tracks":{"items":[{"track":{"id":"VARCHAR","artists":[{"id":"VARCHAR"}]}}]}}').tracks.items).track AS t
    FROM playlist_docs WHERE json_valid(body))
  UNION
  SELECT t.id, t.artists[1].id FROM (
    SELECT unnest(json_transform(body, '{"tracks":[{"id":"VARCHAR","artists":[{"id":"VARCHAR"}]}]}').tracks) AS t
    FROM lookup_responses WHERE endpoint = 'tracks' AND status = 200 AND json_valid(body))
  UNION
  SELECT track_id, artist_id FROM track_store
),
known AS (SELECT * FROM links WHERE track_id IS NOT NULL AND artist_id IS NOT NULL),
names AS (SELECT DISTINCT artist_name, track_id FROM catalog_tracks WHERE artist_name IS NOT NULL),
votes AS (SELECT artist_name, artist_id, count(*) AS n FROM names JOIN known USING (track_id) GROUP BY ALL),
winners AS (SELECT DISTINCT ON (artist_name) artist_name, artist_id FROM votes ORDER BY artist_name, n DESC, artist_id),
looked_up AS (
  SELECT a.id AS artist_id, a.popularity AS artist_popularity, a.followers.total AS artist_followers, a.external_urls.spotify AS artist_url
  FROM (
    SELECT response_id, fetched_at, unnest(list) AS a, unnest(generate_series(1, len(list))) AS position FROM (
      SELECT *, json_transform(body, '{"artists":[{"id":"VARCHAR","popularity":"INTEGER","followers":{"total":"BIGINT"},"external_urls":{"spotify":"VARCHAR"}}]}').artists AS list
      FROM lookup_responses WHERE endpoint = 'artists' AND status = 200 AND json_valid(body)))
  WHERE a.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY fetched_at DESC, response_id DESC, position) = 1
),
details AS (
  SELECT * FROM looked_up
  UNION ALL
  SELECT artist_id, artist_popularity, artist_followers, artist_url FROM artist_store WHERE artist_id NOT IN (SELECT artist_id FROM looked_up)
),
counted AS (
  SELECT artist_name, count(*) AS n_tracks, count(*) FILTER (track_id IN (SELECT track_id FROM known)) AS n_linked FROM names GROUP BY artist_name
),
firsts AS (SELECT artist_name, arg_min(track_id, src_order) AS track_id FROM catalog_tracks GROUP BY artist_name)
SELECT artist_name, n_tracks, n_linked, artist_id, artist_popularity, artist_followers, artist_url,
       CASE WHEN artist_id IS NULL THEN firsts.track_id END AS lookup_track_id
FROM counted LEFT JOIN winners USING (artist_name) LEFT JOIN details USING (artist_id) JOIN firsts USING (artist_name)
