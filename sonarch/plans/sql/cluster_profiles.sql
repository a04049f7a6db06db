-- Each cluster's size, audio features against the average in deviations, five main genres and five most typical tracks.
WITH valid AS (
  SELECT DISTINCT ON (vec_id) vec_id, track_id, cluster, embedding::DOUBLE[] AS e FROM track_vectors
  WHERE len(embedding) = 7 AND len(list_filter(embedding, lambda x: isfinite(x))) = 7
),
lines AS (SELECT DISTINCT ON (track_id) * FROM catalog_tracks ORDER BY track_id, src_order),
described AS (
  SELECT cluster, genre,
         CASE WHEN isfinite(danceability::DOUBLE) THEN danceability::DOUBLE END AS danceability,
         CASE WHEN isfinite(energy::DOUBLE) THEN energy::DOUBLE END AS energy,
         CASE WHEN isfinite(key::DOUBLE) THEN key::DOUBLE END AS key,
         CASE WHEN isfinite(loudness::DOUBLE) THEN loudness::DOUBLE END AS loudness,
         CASE WHEN isfinite(mode::DOUBLE) THEN mode::DOUBLE END AS mode,
         CASE WHEN isfinite(speechiness::DOUBLE) THEN speechiness::DOUBLE END AS speechiness,
         CASE WHEN isfinite(acousticness::DOUBLE) THEN acousticness::DOUBLE END AS acousticness,
         CASE WHEN isfinite(instrumentalness::DOUBLE) THEN instrumentalness::DOUBLE END AS instrumentalness,
         CASE WHEN isfinite(liveness::DOUBLE) THEN liveness::DOUBLE END AS liveness,
         CASE WHEN isfinite(valence::DOUBLE) THEN valence::DOUBLE END AS valence,
         CASE WHEN isfinite(tempo::DOUBLE) THEN tempo::DOUBLE END AS tempo,
         CASE WHEN isfinite(time_signature::DOUBLE) THEN time_signature::DOUBLE END AS time_signature,
         CASE WHEN isfinite(duration_ms::DOUBLE) THEN duration_ms::DOUBLE END AS duration_ms
  FROM valid LEFT JOIN lines USING (track_id)
),
overall AS (
  SELECT
         avg(danceability) AS mean_danceability, stddev_pop(danceability) AS dev_danceability, min(danceability) AS low_danceability, max(danceability) AS high_danceability,
         avg(energy) AS mean_energy, stddev_pop(energy) AS dev_energy, min(energy) AS low_energy, max(energy) AS high_energy,
         avg(key) AS mean_key, stddev_pop(key) AS dev_key, min(key) AS low_key, max(key) AS high_key,
         avg(loudness) AS mean_loudness, stddev_pop(loudness) AS dev_loudness, min(loudness) AS low_loudness, max(loudness) AS high_loudness,
         avg(mode) AS mean_mode, stddev_pop(mode) AS dev_mode, min(mode) AS low_mode, max(mode) AS high_mode,
         avg(speechiness) AS mean_speechiness, stddev_pop(speechiness) AS dev_speechiness, min(speechiness) AS low_speechiness, max(speechiness) AS high_speechiness,
         avg(acousticness) AS mean_acousticness, stddev_pop(acousticness) AS dev_acousticness, min(acousticness) AS low_acousticness, max(acousticness) AS high_acousticness,
         avg(instrumentalness) AS mean_instrumentalness, stddev_pop(instrumentalness) AS dev_instrumentalness, min(instrumentalness) AS low_instrumentalness, max(instrumentalness) AS high_instrumentalness,
         avg(liveness) AS mean_liveness, stddev_pop(liveness) AS dev_liveness, min(liveness) AS low_liveness, max(liveness) AS high_liveness,
         avg(valence) AS mean_valence, stddev_pop(valence) AS dev_valence, min(valence) AS low_valence, max(valence) AS high_valence,
         avg(tempo) AS mean_tempo, stddev_pop(tempo) AS dev_tempo, min(tempo) AS low_tempo, max(tempo) AS high_tempo,
         avg(time_signature) AS mean_time_signature, stddev_pop(time_signature) AS dev_time_signature, min(time_signature) AS low_time_signature, max(time_signature) AS high_time_signature,
         avg(duration_ms) AS mean_duration_ms, stddev_pop(duration_ms) AS dev_duration_ms, min(duration_ms) AS low_duration_ms, max(duration_ms) AS high_duration_ms
  FROM described
),
sizes AS (
  SELECT cluster, count(*) AS n_vectors,
         CASE WHEN count(danceability) = 0 THEN NULL WHEN any_value(low_danceability) = any_value(high_danceability) THEN 0.0 ELSE round((avg(danceability) - any_value(mean_danceability)) / any_value(dev_danceability), 6) END AS danceability,
         CASE WHEN count(energy) = 0 THEN NULL WHEN any_value(low_energy) = any_value(high_energy) THEN 0.0 ELSE round((avg(energy) - any_value(mean_energy)) / any_value(dev_energy), 6) END AS energy,
         CASE WHEN count(key) = 0 THEN NULL WHEN any_value(low_key) = any_value(high_key) THEN 0.0 ELSE round((avg(key) - any_value(mean_key)) / any_value(dev_key), 6) END AS key,
         CASE WHEN count(loudness) = 0 THEN NULL WHEN any_value(low_loudness) = any_value(high_loudness) THEN 0.0 ELSE round((avg(loudness) - any_value(mean_loudness)) / any_value(dev_loudness), 6) END AS loudness,
         CASE WHEN count(mode) = 0 THEN NULL WHEN any_value(low_mode) = any_value(high_mode) THEN 0.0 ELSE round((avg(mode) - any_value(mean_mode)) / any_value(dev_mode), 6) END AS mode,
         CASE WHEN count(speechiness) = 0 THEN NULL WHEN any_value(low_speechiness) = any_value(high_speechiness) THEN 0.0 ELSE round((avg(speechiness) - any_value(mean_speechiness)) / any_value(dev_speechiness), 6) END AS speechiness,
         CASE WHEN count(acousticness) = 0 THEN NULL WHEN any_value(low_acousticness) = any_value(high_acousticness) THEN 0.0 ELSE round((avg(acousticness) - any_value(mean_acousticness)) / any_value(dev_acousticness), 6) END AS acousticness,
         CASE WHEN count(instrumentalness) = 0 THEN NULL WHEN any_value(low_instrumentalness) = any_value(high_instrumentalness) THEN 0.0 ELSE round((avg(instrumentalness) - any_value(mean_instrumentalness)) / any_value(dev_instrumentalness), 6) END AS instrumentalness,
         CASE WHEN count(liveness) = 0 THEN NULL WHEN any_value(low_liveness) = any_value(high_liveness) THEN 0.0 ELSE round((avg(liveness) - any_value(mean_liveness)) / any_value(dev_liveness), 6) END AS liveness,
         CASE WHEN count(valence) = 0 THEN NULL WHEN any_value(low_valence) = any_value(high_valence) THEN 0.0 ELSE round((avg(valence) - any_value(mean_valence)) / any_value(dev_valence), 6) END AS valence,
         CASE WHEN count(tempo) = 0 THEN NULL WHEN any_value(low_tempo) = any_value(high_tempo) THEN 0.0 ELSE round((avg(tempo) - any_value(mean_tempo)) / any_value(dev_tempo), 6) END AS tempo,
         CASE WHEN count(time_signature) = 0 THEN NULL WHEN any_value(low_time_signature) = any_value(high_time_signature) THEN 0.0 ELSE round((avg(time_signature) - any_value(mean_time_signature)) / any_value(dev_time_signature), 6) END AS time_signature,
         CASE WHEN count(duration_ms) = 0 THEN NULL WHEN any_value(low_duration_ms) = any_value(high_duration_ms) THEN 0.0 ELSE round((avg(duration_ms) - any_value(mean_duration_ms)) / any_value(dev_duration_ms), 6) END AS duration_ms
  FROM described, overall GROUP BY cluster
),
genres AS (
  SELECT cluster, list(genre ORDER BY place) AS top_genres
  FROM (SELECT cluster, genre, row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, genre) AS place FROM described WHERE genre IS NOT NULL GROUP BY cluster, genre)
  WHERE place <= 5 GROUP BY cluster
),
centres AS (SELECT cluster, [avg(e[1]), avg(e[2]), avg(e[3]), avg(e[4]), avg(e[5]), avg(e[6]), avg(e[7])] AS c FROM valid GROUP BY cluster),
typical AS (
  SELECT cluster, list(track_id ORDER BY place) AS typical_tracks
  FROM (SELECT cluster, track_id, row_number() OVER (PARTITION BY cluster ORDER BY round(list_distance(e, c) ** 2, 6), vec_id) AS place FROM valid JOIN centres USING (cluster))
  WHERE place <= 5 GROUP BY cluster
)
SELECT cluster, n_vectors, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, time_signature, duration_ms, coalesce(top_genres, []) AS top_genres, typical_tracks
FROM sizes LEFT JOIN genres USING (cluster) JOIN typical USING (cluster)
