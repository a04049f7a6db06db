-- Artists store after streaming every artist lookup, latest response winning.
WITH responses AS (
  SELECT DISTINCT ON (response_id) * FROM lookup_responses
  WHERE endpoint = 'artists' AND status = 200 AND json_valid(body)
),
entries AS (
  SELECT response_id, request_id, fetched_at,
         unnest(json_transform(body, '{"artists":[{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER","followers":{"total":"BIGINT"},"images":[{"url":"VARCHAR"}],"external_urls":{"spotify":"VARCHAR"}}]}').artists) AS e,
         unnest(generate_series(1, len(json_transform(body, '{"artists":[{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER","followers":{"total":"BIGINT"},"images":[{"url":"VARCHAR"}],"external_urls":{"spotify":"VARCHAR"}}]}').artists)))::INTEGER AS position
  FROM responses
),
arows AS (
  SELECT response_id, fetched_at, position, e.id AS artist_id, e.name AS artist_name, e.popularity AS artist_popularity,
         e.images[len(e.images) // 2 + 1].url AS artist_image_url, e.followers.total AS artist_followers,
         e.external_urls.spotify AS artist_url
  FROM entries WHERE e IS NOT NULL
),
incoming AS (
  SELECT artist_id, artist_name, artist_popularity, artist_image_url, artist_followers, artist_url, fetched_at AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, response_id DESC, position ASC) AS rn
    FROM arows WHERE artist_id IS NOT NULL)
  WHERE rn = 1
)
SELECT * FROM artist_store WHERE artist_id NOT IN (SELECT artist_id FROM incoming)
UNION ALL
SELECT * FROM incoming
