-- Unrounded totals per player under every definition.
SELECT definition, player_id,
       count(*) AS total_runs,
       count(DISTINCT game_id) AS n_games,
       count(*) / count(DISTINCT game_id) AS runs_per_game,
       sum(distance_m) AS total_distance_m,
       avg(duration_sec) AS mean_duration_sec,
       avg(pct_of_vmax) AS mean_pct_of_vmax,
       avg(peak_speed_kmh::DOUBLE) AS mean_peak_speed_kmh
FROM runs_by_definition
GROUP BY definition, player_id
