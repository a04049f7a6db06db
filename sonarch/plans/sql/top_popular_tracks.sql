-- The 50 most popular distinct tracks, first line per id, ties by track_id.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY src_order) AS rn
    FROM catalog_tracks WHERE popularity IS NOT NULL)
  WHERE rn = 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY popularity DESC, track_id ASC)::INTEGER AS rank,
         track_id, track_name, artist_name, popularity
  FROM first)
WHERE rank <= 50
