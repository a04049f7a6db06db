-- Catalog lines with none of popularity, year and the 13 audio features null.
SELECT * FROM catalog_tracks
WHERE popularity IS NOT NULL AND year IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND key IS NOT NULL AND loudness IS NOT NULL AND mode IS NOT NULL AND speechiness IS NOT NULL AND acousticness IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND valence IS NOT NULL AND tempo IS NOT NULL AND time_signature IS NOT NULL AND duration_ms IS NOT NULL
