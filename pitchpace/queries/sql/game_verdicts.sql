-- The status of every discovered game, without the wording of its error.
WITH counted AS (
    SELECT g.*, count(*) FILTER (is_good) AS good_lines, count(*) FILTER (is_bad) AS bad_lines
    FROM discover_games g
    LEFT JOIN judged_lines USING (game_id)
    GROUP BY ALL
), judged AS (
    SELECT game_id,
           CASE
               WHEN roster_path IS NULL THEN 'missing_roster'
               WHEN metadata_path IS NULL THEN 'missing_metadata'
               WHEN metadata_path NOT IN (SELECT file_path FROM valid_metadata) THEN 'bad_metadata'
               WHEN game_id NOT IN (SELECT game_id FROM valid_rosters) THEN 'bad_roster'
               WHEN bad_lines > 0 THEN 'bad_tracking'
               WHEN good_lines = 0 THEN 'empty_tracking'
               ELSE 'loaded'
           END AS status,
           good_lines, bad_lines
    FROM counted
)
SELECT judged.*, count(*) FILTER (status = 'loaded' AND ball_state = 'alive') AS n_rows
FROM judged
LEFT JOIN read_tracking USING (game_id)
GROUP BY ALL
