SELECT filter_id, 'players' AS chart, team_name, team_short, player_id, vmax_kmh,
       runs_per_game_dynamic AS y_value, games_appeared AS point_size, position_group AS point_group
FROM dynamic_player_summary
UNION ALL
SELECT filter_id, 'teams', team_name, team_short, NULL, avg_vmax_kmh, avg_runs_per_game, n_players,
       NULL
FROM team_profile
UNION ALL
SELECT filter_id, 'comparison', team_name, team_short, player_id, vmax_kmh, threshold_kmh, NULL,
       category
FROM dynamic_comparison
