-- First valid line per popularity, year, genre and the 13 audio features.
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
