-- First line (lowest src_order) of each exact artist name; null names form one group.
SELECT artist_name, arg_min(track_id, src_order) AS track_id, min(src_order) AS src_order
FROM catalog_tracks GROUP BY artist_name
