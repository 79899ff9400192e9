WITH games AS (
    SELECT regexp_extract(file_path, '^tracking_data/([^/]+)\.jsonl\.bz2$', 1) AS game_id,
           file_path AS tracking_path
    FROM landing_files
)
SELECT game_id, tracking_path,
       metadata.file_path AS metadata_path,
       coalesce(plain.file_path, suffixed.file_path) AS roster_path,
       metadata_path IS NOT NULL AND roster_path IS NOT NULL AS is_complete
FROM games
LEFT JOIN landing_files metadata ON metadata.file_path = 'metadata/' || game_id || '.json'
LEFT JOIN landing_files plain ON plain.file_path = 'rosters/' || game_id || '.json'
LEFT JOIN landing_files suffixed ON suffixed.file_path = 'rosters/' || game_id || '_rosters.json'
WHERE game_id <> ''
