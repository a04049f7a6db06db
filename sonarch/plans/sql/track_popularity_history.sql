-- Periods of equal popularity per track, over the tracks store, playlist documents and track lookups.
WITH docs AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_docs WHERE json_valid(body)),
items AS (
  SELECT snapshot_id, fetched_at, json_transform(body, '{"tracks":{"items":[{"track":{"id":"VARCHAR","popularity":"INTEGER"}}]}}').tracks.items AS list FROM docs
),
responses AS (
  SELECT DISTINCT ON (response_id) * FROM lookup_responses WHERE endpoint = 'tracks' AND status = 200 AND json_valid(body)
),
entries AS (SELECT response_id, fetched_at, json_transform(body, '{"tracks":[{"id":"VARCHAR","popularity":"INTEGER"}]}').tracks AS list FROM responses),
seen AS (
  SELECT item.track.id AS track_id, item.track.popularity AS popularity, fetched_at AS seen_at, 1 AS source, snapshot_id AS document, position
  FROM (SELECT *, unnest(list) AS item, unnest(generate_series(1, len(list))) AS position FROM items)
  UNION ALL
  SELECT item.id, item.popularity, fetched_at, 2, response_id, position
  FROM (SELECT *, unnest(list) AS item, unnest(generate_series(1, len(list))) AS position FROM entries)
  UNION ALL
  SELECT track_id, track_popularity, updated_at, 0, 0, 0 FROM track_store
),
once AS (
  SELECT track_id, seen_at, popularity FROM seen WHERE track_id IS NOT NULL AND popularity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id, seen_at ORDER BY source DESC, document DESC, position) = 1
),
marked AS (
  SELECT *, coalesce((lag(popularity) OVER (PARTITION BY track_id ORDER BY seen_at) <> popularity)::INTEGER, 1) AS starts FROM once
),
periods AS (SELECT *, sum(starts) OVER (PARTITION BY track_id ORDER BY seen_at) AS period FROM marked)
SELECT track_id, popularity, valid_from, lead(valid_from) OVER (PARTITION BY track_id ORDER BY valid_from) AS valid_to, n_observations
FROM (SELECT track_id, popularity, min(seen_at) AS valid_from, count(*) AS n_observations FROM periods GROUP BY track_id, popularity, period)
