-- Every distinct track id in ascending order with its first catalog line.
WITH ids AS (
  SELECT track_id, row_number() OVER (ORDER BY track_id) AS position
  FROM (SELECT DISTINCT track_id FROM catalog_tracks WHERE track_id IS NOT NULL)
),
first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY src_order) AS rn FROM catalog_tracks)
  WHERE rn = 1
)
SELECT ids.position::INTEGER AS position, ids.track_id, first.src_order, first.track_name, first.artist_name, first.popularity
FROM ids LEFT JOIN first USING (track_id)
