-- One row per item of each valid stored chart.
WITH s AS (
  SELECT playlist_id, json_transform(body, '{"items":[{"track_id":"VARCHAR","track_rank":"INTEGER","status":"VARCHAR"}]}').items AS items
  FROM chart_store WHERE json_valid(body)
)
SELECT playlist_id, position::INTEGER AS position, item.track_id, item.track_rank, item.status
FROM (SELECT playlist_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS position FROM s)
