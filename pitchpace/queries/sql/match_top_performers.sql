SELECT game_id, player_id,
       row_number() OVER (PARTITION BY game_id ORDER BY count(*) DESC, player_id) AS list_rank,
       list_rank <= 15 AS is_charted,
       player_name, team_short, position_group, count(*) AS total_runs,
       sum(distance_m) AS total_distance_m, max(peak_speed_kmh) AS max_peak_speed_kmh,
       avg(peak_speed_kmh::DOUBLE) AS avg_peak_speed_kmh,
       100 * avg(pct_of_vmax) AS avg_intensity_pct
FROM grouped_runs
WHERE pct_of_vmax >= 0.8 AND player_name IS NOT NULL AND team_short IS NOT NULL
GROUP BY game_id, player_id, player_name, team_short, position_group
