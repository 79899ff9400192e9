SELECT row_number() OVER (ORDER BY runs_per_game DESC, player_id) AS list_rank,
       player_id, player_name, team_name, position_code, jersey_number, vmax_kmh, threshold_kmh,
       games_appeared, total_runs, runs_per_game, distance_per_game_m, mean_pct_of_vmax_pct,
       tournament_peak_speed_kmh
FROM gold_player_summary
QUALIFY list_rank <= 20
