-- Lines whose artist name contains 'various', ignoring case.
SELECT * FROM catalog_tracks WHERE regexp_matches(artist_name, 'various', 'i')
