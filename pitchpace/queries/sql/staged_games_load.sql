WITH staged AS (
    SELECT game_id, count(*) FILTER (is_tracking) AS n_tracking,
           count(*) FILTER (NOT is_tracking) AS n_roster
    FROM (
        SELECT game_id, true AS is_tracking FROM tracking_frames
        UNION ALL
        SELECT game_id, false FROM rosters
    )
    GROUP BY game_id
)
SELECT 'overwrite' AS write_mode, game_id, n_tracking AS tracking_rows, n_roster AS roster_rows
FROM staged
UNION ALL
SELECT 'append', game_id, 2 * n_tracking, 2 * n_roster FROM staged
