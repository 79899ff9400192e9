SELECT game_id, team_short, count(*) AS total_runs, sum(distance_m) AS total_distance_m,
       avg(peak_speed_kmh::DOUBLE) AS avg_peak_speed_kmh, max(peak_speed_kmh) AS max_peak_speed_kmh,
       100 * avg(pct_of_vmax) AS avg_intensity_pct, count(DISTINCT player_id) AS n_players
FROM gold_runs
WHERE pct_of_vmax >= 0.8 AND team_short IS NOT NULL
GROUP BY game_id, team_short
