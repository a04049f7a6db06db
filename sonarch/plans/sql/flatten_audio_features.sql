-- One row of 13 features per non-null entry of successful audio-feature lookups.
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
SELECT response_id, position, track_id, danceability, energy, key, loudness, mode, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo, time_signature, duration_ms FROM frows
