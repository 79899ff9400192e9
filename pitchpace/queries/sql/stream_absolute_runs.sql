SELECT player_id, game_id, start_frame_id, end_frame_id, period_id, duration_sec, peak_speed_kmh,
       mean_speed_kmh, distance_m
FROM absolute_runs
