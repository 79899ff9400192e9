SELECT game_id, position_group, count(*) AS total_runs, 100 * avg(pct_of_vmax) AS avg_intensity_pct,
       avg(peak_speed_kmh::DOUBLE) AS avg_peak_speed_kmh
FROM grouped_runs
WHERE pct_of_vmax >= 0.8
GROUP BY game_id, position_group
