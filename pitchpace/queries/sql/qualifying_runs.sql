SELECT filter_id, player_id, game_id, period_id, run_id, team_short, position_group, is_selected,
       pct_of_vmax, peak_speed_kmh, duration_sec, distance_m, start_x, start_y
FROM runs_per_setting
WHERE is_in_match
