SELECT match_week, CASE WHEN match_week <= 3 THEN 'Group Stage' ELSE 'Knockout' END AS match_round,
       count(*) AS total_runs, count(DISTINCT game_id) AS n_games,
       total_runs / n_games AS runs_per_game, avg(peak_speed_kmh::DOUBLE) AS avg_peak_speed_kmh,
       100 * avg(pct_of_vmax) AS avg_intensity_pct
FROM gold_runs
WHERE pct_of_vmax >= 0.8 AND match_week IS NOT NULL
GROUP BY match_week
