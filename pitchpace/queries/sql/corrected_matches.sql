-- The match table, in which delivered metadata takes the place of what was loaded before.
SELECT DISTINCT * FROM match_metadata ANTI JOIN match_metadata_load USING (game_id)
UNION ALL BY NAME
SELECT * FROM match_metadata_load
