SELECT filter_id, position_group, avg(runs_per_game_dynamic) AS avg_runs_per_game,
       avg(vmax_kmh) AS avg_vmax_kmh, avg(threshold_kmh) AS avg_threshold_kmh,
       avg(distance_per_game_m) AS avg_distance_per_game_m,
       avg(mean_pct_of_vmax_pct) AS avg_intensity_pct,
       avg(tournament_peak_speed_kmh) AS avg_peak_speed_kmh, count(player_name) AS n_players
FROM dynamic_player_summary
GROUP BY filter_id, position_group
