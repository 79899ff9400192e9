SELECT team_name, team_short, avg(runs_per_game) AS avg_runs_per_game_per_player,
       sum(total_runs)::BIGINT AS total_team_runs, avg(vmax_kmh) AS avg_vmax_kmh,
       avg(distance_per_game_m) AS avg_distance_per_game_m,
       avg(tournament_peak_speed_kmh) AS avg_peak_speed_kmh, count(*) AS n_players_tracked
FROM gold_player_summary
GROUP BY team_name, team_short
