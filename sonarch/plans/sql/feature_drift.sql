-- Greatest distance between the distributions of catalog and newly looked-up audio features, and the share out of range.
WITH fitted AS (
WITH valid AS (
  SELECT * FROM catalog_tracks
  WHERE popularity IS NOT NULL AND year IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND key IS NOT NULL AND loudness IS NOT NULL AND mode IS NOT NULL AND speechiness IS NOT NULL AND acousticness IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND valence IS NOT NULL AND tempo IS NOT NULL AND time_signature IS NOT NULL AND duration_ms IS NOT NULL
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY popularity, year, genre, danceability, energy, key, loudness, mode, speechiness,
                   acousticness, instrumentalness, liveness, valence, tempo, time_signature, duration_ms
      ORDER BY src_order) AS rn
    FROM valid)
  WHERE rn = 1
),
numbered AS (
  SELECT row_number() OVER (ORDER BY src_order) - 1 AS unique_id, * FROM dedup
)
SELECT * FROM dedup
),
latest AS (
WITH responses AS (
  SELECT DISTINCT ON (response_id) * FROM lookup_responses
  WHERE endpoint = 'audio-features' AND status = 200 AND json_valid(body)
),
entries AS (
  SELECT response_id, request_id, fetched_at,
         unnest(json_transform(body, '{"audio_features":[{"id":"VARCHAR","danceability":"DOUBLE","energy":"DOUBLE","key":"INTEGER","loudness":"DOUBLE","mode":"INTEGER","speechiness":"DOUBLE","acousticness":"DOUBLE","instrumentalness":"DOUBLE","liveness":"DOUBLE","valence":"DOUBLE","tempo":"DOUBLE","time_signature":"INTEGER","duration_ms":"BIGINT"}]}').audio_features) AS e,
         unnest(generate_series(1, len(json_transform(body, '{"audio_features":[{"id":"VARCHAR","danceability":"DOUBLE","energy":"DOUBLE","key":"INTEGER","loudness":"DOUBLE","mode":"INTEGER","speechiness":"DOUBLE","acousticness":"DOUBLE","instrumentalness":"DOUBLE","liveness":"DOUBLE","valence":"DOUBLE","tempo":"DOUBLE","time_signature":"INTEGER","duration_ms":"BIGINT"}]}').audio_features)))::INTEGER AS position
  FROM responses
),
frows AS (
  SELECT response_id, fetched_at, position, e.id AS track_id, e.danceability, e.energy, e.key, e.loudness, e.mode,
         e.speechiness, e.acousticness, e.instrumentalness, e.liveness, e.valence, e.tempo, e.time_signature, e.duration_ms
  FROM entries WHERE e IS NOT NULL
)
SELECT * EXCLUDE (rn, response_id, position, fetched_at), fetched_at AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC, position ASC) AS rn
  FROM frows WHERE track_id IS NOT NULL)
WHERE rn = 1
),
listed AS (
  SELECT unnest([{'feature': 'danceability', 'value': danceability::DOUBLE}, {'feature': 'energy', 'value': energy::DOUBLE}, {'feature': 'key', 'value': key::DOUBLE}, {'feature': 'loudness', 'value': loudness::DOUBLE}, {'feature': 'mode', 'value': mode::DOUBLE}, {'feature': 'speechiness', 'value': speechiness::DOUBLE}, {'feature': 'acousticness', 'value': acousticness::DOUBLE}, {'feature': 'instrumentalness', 'value': instrumentalness::DOUBLE}, {'feature': 'liveness', 'value': liveness::DOUBLE}, {'feature': 'valence', 'value': valence::DOUBLE}, {'feature': 'tempo', 'value': tempo::DOUBLE}, {'feature': 'time_signature', 'value': time_signature::DOUBLE}, {'feature': 'duration_ms', 'value': duration_ms::DOUBLE}]) AS v, 1 AS old, 0 AS new FROM fitted
  UNION ALL
  SELECT unnest([{'feature': 'danceability', 'value': danceability::DOUBLE}, {'feature': 'energy', 'value': energy::DOUBLE}, {'feature': 'key', 'value': key::DOUBLE}, {'feature': 'loudness', 'value': loudness::DOUBLE}, {'feature': 'mode', 'value': mode::DOUBLE}, {'feature': 'speechiness', 'value': speechiness::DOUBLE}, {'feature': 'acousticness', 'value': acousticness::DOUBLE}, {'feature': 'instrumentalness', 'value': instrumentalness::DOUBLE}, {'feature': 'liveness', 'value': liveness::DOUBLE}, {'feature': 'valence', 'value': valence::DOUBLE}, {'feature': 'tempo', 'value': tempo::DOUBLE}, {'feature': 'time_signature', 'value': time_signature::DOUBLE}, {'feature': 'duration_ms', 'value': duration_ms::DOUBLE}]), 0, 1 FROM latest
),
counted AS (
  SELECT v.feature AS feature, v.value AS value, sum(old) AS old, sum(new) AS new FROM listed WHERE isfinite(v.value) GROUP BY ALL
),
reached AS (
  SELECT *, sum(old) OVER upto AS old_below, sum(new) OVER upto AS new_below, sum(old) OVER whole AS old_all, sum(new) OVER whole AS new_all,
         min(CASE WHEN old > 0 THEN value END) OVER whole AS low, max(CASE WHEN old > 0 THEN value END) OVER whole AS high
  FROM counted WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
),
measured AS (
  SELECT feature, any_value(old_all) AS n_catalog, any_value(new_all) AS n_new, max(abs(old_below / old_all - new_below / new_all)) AS distance,
         coalesce(sum(new) FILTER (value < low OR value > high), 0) / any_value(new_all) AS outside_share
  FROM reached GROUP BY feature
)
SELECT feature, coalesce(n_catalog, 0)::BIGINT AS n_catalog, coalesce(n_new, 0)::BIGINT AS n_new,
       CASE WHEN n_catalog > 0 AND n_new > 0 THEN distance END AS distance, CASE WHEN n_catalog > 0 AND n_new > 0 THEN outside_share END AS outside_share
FROM (SELECT unnest(['danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo', 'time_signature', 'duration_ms']) AS feature) LEFT JOIN measured USING (feature)
