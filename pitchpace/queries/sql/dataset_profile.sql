SELECT count(*) AS n_rows,
       count(DISTINCT game_id) AS n_games,
       count(DISTINCT player_id) AS n_players,
       (SELECT count(*) FROM silver_vmax WHERE low_confidence) AS low_confidence_players,
       (SELECT count(*) FROM silver_vmax WHERE NOT low_confidence) AS high_confidence_players,
       count(*) FILTER (is_high_speed) AS high_speed_frames,
       100 * high_speed_frames / nullif(n_rows, 0) AS high_speed_pct
FROM silver_build
