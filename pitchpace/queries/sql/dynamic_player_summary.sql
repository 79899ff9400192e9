SELECT filter_id, player_id, player_name, team_name, s.team_short, position_code, p.position_group,
       games_appeared, vmax_kmh, threshold_kmh, distance_per_game_m, mean_pct_of_vmax_pct,
       tournament_peak_speed_kmh,
       vmax_kmh * threshold_pct AS threshold_at_pct,
       count(run_id) AS total_runs_dynamic,
       nullif(count(DISTINCT game_id), 0) AS games_with_runs,
       round(100 * count(run_id) / greatest(count(DISTINCT game_id), 1)) / 100
           AS runs_per_game_dynamic,
       100 * avg(pct_of_vmax) AS mean_pct_dynamic,
       avg(duration_sec) AS mean_duration_dynamic,
       sum(distance_m) AS total_distance_dynamic,
       coalesce(avg(peak_speed_kmh::DOUBLE), 0) AS mean_peak_dynamic
FROM players_per_setting p
JOIN gold_player_summary s USING (player_id)
LEFT JOIN qualifying_runs USING (filter_id, player_id)
GROUP BY ALL
