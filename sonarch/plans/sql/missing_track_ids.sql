-- Distinct catalog track ids absent from the tracks store.
SELECT DISTINCT track_id FROM catalog_tracks
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track_store WHERE track_id IS NOT NULL)
