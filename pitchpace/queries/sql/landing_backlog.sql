WITH paths AS (
    SELECT game_id, is_complete, unnest([tracking_path, metadata_path, roster_path]) AS file_path
    FROM discover_games
), landed AS (
    SELECT game_id, is_complete, max(modified_at) AS landed_at
    FROM paths
    JOIN landing_files USING (file_path)
    GROUP BY ALL
), loaded AS (
    SELECT game_id, max(ingested_at) AS loaded_at FROM tracking_frames GROUP BY game_id
)
SELECT game_id,
       CASE WHEN landed_at <= loaded_at THEN 'loaded'
            WHEN NOT is_complete THEN 'incomplete'
            WHEN loaded_at IS NULL THEN 'new'
            ELSE 'resent' END AS state,
       landed_at, loaded_at
FROM landed
LEFT JOIN loaded USING (game_id)
