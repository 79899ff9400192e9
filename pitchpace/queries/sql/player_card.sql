SELECT filter_id, player_id, player_name, team_name, position_code, vmax_kmh, total_runs_dynamic,
       runs_per_game_dynamic
FROM dynamic_player_summary
WHERE player_name IS NOT NULL
