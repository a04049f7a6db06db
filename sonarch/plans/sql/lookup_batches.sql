-- Missing ids in code-point order, cut into batches of 50.
WITH ids AS (
  SELECT DISTINCT track_id FROM catalog_tracks
  WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track_store WHERE track_id IS NOT NULL)
), num AS (SELECT track_id, row_number() OVER (ORDER BY track_id) - 1 AS i FROM ids)
SELECT track_id, (i // 50)::BIGINT AS batch_no, (i % 50 + 1)::INTEGER AS position FROM num
