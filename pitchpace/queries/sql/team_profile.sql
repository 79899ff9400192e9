SELECT filter_id, team_name, team_short, avg(runs_per_game_dynamic) AS avg_runs_per_game,
       sum(total_runs_dynamic)::BIGINT AS total_team_runs, avg(vmax_kmh) AS avg_vmax_kmh,
       avg(tournament_peak_speed_kmh) AS avg_peak_speed_kmh,
       avg(distance_per_game_m) AS avg_distance_per_game_m,
       avg(mean_pct_of_vmax_pct) AS avg_intensity_pct, count(player_name) AS n_players
FROM dynamic_player_summary
WHERE team_name IS NOT NULL
GROUP BY filter_id, team_name, team_short
