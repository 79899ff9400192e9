SELECT filter_id, match_round, count(*) AS total_runs, n_games, count(*) / n_games AS runs_per_game,
       100 * avg(pct_of_vmax) AS avg_intensity_pct,
       avg(peak_speed_kmh::DOUBLE) AS avg_peak_speed_kmh, avg(distance_m) AS avg_distance_m,
       avg(duration_sec) AS avg_duration_sec
FROM runs_per_phase
GROUP BY filter_id, match_round, n_games
