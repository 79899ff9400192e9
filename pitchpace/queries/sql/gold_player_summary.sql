WITH totals AS (
    SELECT player_id,
           count(DISTINCT game_id) AS games_appeared,
           count(*) AS total_runs,
           round(100 * total_runs / games_appeared) / 100 AS runs_per_game,
           round(sum(distance_m) + 1e-10, 1) AS total_distance_m,
           round(sum(distance_m) / games_appeared + 1e-10, 1) AS distance_per_game_m,
           round(sum(round(duration_sec * 100)) / total_runs) / 100 AS mean_duration_sec,
           round(100 * avg(pct_of_vmax) + 1e-10, 1) AS mean_pct_of_vmax_pct,
           round(max(peak_speed_kmh::DOUBLE), 2) AS tournament_peak_speed_kmh,
           round(avg(peak_speed_kmh::DOUBLE) + 1e-10, 2) AS mean_peak_speed_kmh
    FROM gold_runs
    GROUP BY player_id
)
SELECT player_id, player_name, team_name, team_short, position_code, jersey_number, is_starter,
       round(vmax_kmh::DOUBLE, 2) AS vmax_kmh,
       speed_threshold_kmh AS threshold_kmh,
       low_confidence,
       totals.* EXCLUDE (player_id)
FROM totals
JOIN silver_vmax USING (player_id)
LEFT JOIN player_lookup USING (player_id)
