-- Summary statistics per numeric catalog column, nulls ignored.
WITH v AS (
  UNPIVOT (
    SELECT popularity::DOUBLE AS popularity, year::DOUBLE AS year, danceability::DOUBLE AS danceability,
           energy::DOUBLE AS energy, key::DOUBLE AS key, loudness::DOUBLE AS loudness, mode::DOUBLE AS mode,
           speechiness::DOUBLE AS speechiness, acousticness::DOUBLE AS acousticness,
           instrumentalness::DOUBLE AS instrumentalness, liveness::DOUBLE AS liveness, valence::DOUBLE AS valence,
           tempo::DOUBLE AS tempo, time_signature::DOUBLE AS time_signature, duration_ms::DOUBLE AS duration_ms
    FROM catalog_tracks)
  ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY column_name
