-- The 15 numeric columns at zero mean and unit population deviation.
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
)
SELECT unique_id, CASE WHEN stddev_pop(popularity) OVER () = 0 THEN 0.0 ELSE (popularity - avg(popularity) OVER ()) / stddev_pop(popularity) OVER () END AS popularity, CASE WHEN stddev_pop(year_encoded) OVER () = 0 THEN 0.0 ELSE (year_encoded - avg(year_encoded) OVER ()) / stddev_pop(year_encoded) OVER () END AS year_encoded, CASE WHEN stddev_pop(danceability) OVER () = 0 THEN 0.0 ELSE (danceability - avg(danceability) OVER ()) / stddev_pop(danceability) OVER () END AS danceability, CASE WHEN stddev_pop(energy) OVER () = 0 THEN 0.0 ELSE (energy - avg(energy) OVER ()) / stddev_pop(energy) OVER () END AS energy, CASE WHEN stddev_pop(key) OVER () = 0 THEN 0.0 ELSE (key - avg(key) OVER ()) / stddev_pop(key) OVER () END AS key, CASE WHEN stddev_pop(loudness) OVER () = 0 THEN 0.0 ELSE (loudness - avg(loudness) OVER ()) / stddev_pop(loudness) OVER () END AS loudness, CASE WHEN stddev_pop(mode) OVER () = 0 THEN 0.0 ELSE (mode - avg(mode) OVER ()) / stddev_pop(mode) OVER () END AS mode, CASE WHEN stddev_pop(speechiness) OVER () = 0 THEN 0.0 ELSE (speechiness - avg(speechiness) OVER ()) / stddev_pop(speechiness) OVER () END AS speechiness, CASE WHEN stddev_pop(acousticness) OVER () = 0 THEN 0.0 ELSE (acousticness - avg(acousticness) OVER ()) / stddev_pop(acousticness) OVER () END AS acousticness, CASE WHEN stddev_pop(instrumentalness) OVER () = 0 THEN 0.0 ELSE (instrumentalness - avg(instrumentalness) OVER ()) / stddev_pop(instrumentalness) OVER () END AS instrumentalness, CASE WHEN stddev_pop(liveness) OVER () = 0 THEN 0.0 ELSE (liveness - avg(liveness) OVER ()) / stddev_pop(liveness) OVER () END AS liveness, CASE WHEN stddev_pop(valence) OVER () = 0 THEN 0.0 ELSE (valence - avg(valence) OVER ()) / stddev_pop(valence) OVER () END AS valence, CASE WHEN stddev_pop(tempo) OVER () = 0 THEN 0.0 ELSE (tempo - avg(tempo) OVER ()) / stddev_pop(tempo) OVER () END AS tempo, CASE WHEN stddev_pop(time_signature) OVER () = 0 THEN 0.0 ELSE (time_signature - avg(time_signature) OVER ()) / stddev_pop(time_signature) OVER () END AS time_signature, CASE WHEN stddev_pop(duration_ms) OVER () = 0 THEN 0.0 ELSE (duration_ms - avg(duration_ms) OVER ()) / stddev_pop(duration_ms) OVER () END AS duration_ms FROM enc
