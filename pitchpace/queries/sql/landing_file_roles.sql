WITH claims AS (
    SELECT game_id, unnest(['tracking', 'metadata', 'roster', 'second_roster']) AS claimed_as,
           unnest([
               tracking_path, metadata_path, roster_path, 'rosters/' || game_id || '_rosters.json'
           ]) AS file_path
    FROM discover_games
)
SELECT file_path,
       coalesce(
           claimed_as,
           if(regexp_full_match(file_path, '(metadata|rosters)/[^/]+\.json'), 'unpaired', 'stray')
       ) AS role,
       game_id
FROM landing_files
LEFT JOIN claims USING (file_path)
WHERE regexp_matches(file_path, '^(tracking_data|metadata|rosters)/')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY claimed_as, game_id) = 1
