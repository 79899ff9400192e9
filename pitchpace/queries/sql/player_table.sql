SELECT filter_id, player_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY runs_per_game_dynamic DESC, player_id)
           AS list_rank,
       player_name, team_name, position_group, position_code, games_appeared, vmax_kmh,
       threshold_at_pct, total_runs_dynamic, runs_per_game_dynamic, distance_per_game_m,
       mean_peak_dynamic,
       CASE WHEN mean_pct_of_vmax_pct > 100 THEN 100 ELSE mean_pct_of_vmax_pct END
           AS capped_intensity_pct,
       tournament_peak_speed_kmh
FROM dynamic_player_summary
