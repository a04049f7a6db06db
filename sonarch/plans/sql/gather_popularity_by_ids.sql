-- Scaled popularity of every row id, listed in descending id order.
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
),
enc AS (
  SELECT n.unique_id, n.artist_name, n.track_name, n.track_id, n.genre,
         n.popularity::DOUBLE AS popularity, (y.code)::DOUBLE AS year_encoded,
         n.danceability::DOUBLE AS danceability, n.energy::DOUBLE AS energy, (n.key + 1)::DOUBLE AS key,
         n.loudness::DOUBLE AS loudness, n.mode::DOUBLE AS mode, n.speechiness::DOUBLE AS speechiness,
         n.acousticness::DOUBLE AS acousticness, n.instrumentalness::DOUBLE AS instrumentalness,
         n.liveness::DOUBLE AS liveness, n.valence::DOUBLE AS valence, n.tempo::DOUBLE AS tempo,
         n.time_signature::DOUBLE AS time_signature, n.duration_ms::DOUBLE AS duration_ms
  FROM numbered n
  JOIN (SELECT year, dense_rank() OVER (ORDER BY year) - 1 AS code FROM (SELECT DISTINCT year FROM numbered)) y
    USING (year)
),
feat AS (SELECT unique_id, track_id, CASE WHEN max(popularity) OVER () = min(popularity) OVER () THEN 0.0 ELSE (popularity - min(popularity) OVER ()) / (max(popularity) OVER () - min(popularity) OVER ()) END AS popularity, CASE WHEN max(year_encoded) OVER () = min(year_encoded) OVER () THEN 0.0 ELSE (year_encoded - min(year_encoded) OVER ()) / (max(year_encoded) OVER () - min(year_encoded) OVER ()) END AS year_encoded, CASE WHEN max(danceability) OVER () = min(danceability) OVER () THEN 0.0 ELSE (danceability - min(danceability) OVER ()) / (max(danceability) OVER () - min(danceability) OVER ()) END AS danceability, CASE WHEN max(energy) OVER () = min(energy) OVER () THEN 0.0 ELSE (energy - min(energy) OVER ()) / (max(energy) OVER () - min(energy) OVER ()) END AS energy, CASE WHEN max(key) OVER () = min(key) OVER () THEN 0.0 ELSE (key - min(key) OVER ()) / (max(key) OVER () - min(key) OVER ()) END AS key, CASE WHEN max(loudness) OVER () = min(loudness) OVER () THEN 0.0 ELSE (loudness - min(loudness) OVER ()) / (max(loudness) OVER () - min(loudness) OVER ()) END AS loudness, CASE WHEN max(mode) OVER () = min(mode) OVER () THEN 0.0 ELSE (mode - min(mode) OVER ()) / (max(mode) OVER () - min(mode) OVER ()) END AS mode, CASE WHEN max(speechiness) OVER () = min(speechiness) OVER () THEN 0.0 ELSE (speechiness - min(speechiness) OVER ()) / (max(speechiness) OVER () - min(speechiness) OVER ()) END AS speechiness, CASE WHEN max(acousticness) OVER () = min(acousticness) OVER () THEN 0.0 ELSE (acousticness - min(acousticness) OVER ()) / (max(acousticness) OVER () - min(acousticness) OVER ()) END AS acousticness, CASE WHEN max(instrumentalness) OVER () = min(instrumentalness) OVER () THEN 0.0 ELSE (instrumentalness - min(instrumentalness) OVER ()) / (max(instrumentalness) OVER () - min(instrumentalness) OVER ()) END AS instrumentalness, CASE WHEN max(liveness) OVER () = min(liveness) OVER () THEN 0.0 ELSE (liveness - min(liveness) OVER ()) / (max(liveness) OVER () - min(liveness) OVER ()) END AS liveness, CASE WHEN max(valence) OVER () = min(valence) OVER () THEN 0.0 ELSE (valence - min(valence) OVER ()) / (max(valence) OVER () - min(valence) OVER ()) END AS valence, CASE WHEN max(tempo) OVER () = min(tempo) OVER () THEN 0.0 ELSE (tempo - min(tempo) OVER ()) / (max(tempo) OVER () - min(tempo) OVER ()) END AS tempo, CASE WHEN max(time_signature) OVER () = min(time_signature) OVER () THEN 0.0 ELSE (time_signature - min(time_signature) OVER ()) / (max(time_signature) OVER () - min(time_signature) OVER ()) END AS time_signature, CASE WHEN max(duration_ms) OVER () = min(duration_ms) OVER () THEN 0.0 ELSE (duration_ms - min(duration_ms) OVER ()) / (max(duration_ms) OVER () - min(duration_ms) OVER ()) END AS duration_ms FROM enc)
SELECT (row_number() OVER (ORDER BY unique_id DESC))::BIGINT AS position, unique_id, track_id, popularity FROM feat
