SELECT position_code, avg(runs_per_game) AS avg_runs_per_game, avg(vmax_kmh) AS avg_vmax_kmh,
       avg(threshold_kmh) AS avg_threshold_kmh, avg(distance_per_game_m) AS avg_distance_per_game_m,
       avg(mean_pct_of_vmax_pct) AS avg_intensity_pct, count(*) AS n_players
FROM gold_player_summary
GROUP BY position_code
