SELECT CASE
           WHEN start_x < -17.5 THEN 'Defensive third'
           WHEN start_x < 17.5 THEN 'Middle third'
           ELSE 'Attacking third'
       END AS pitch_zone,
       position_code, count(*) AS n_runs, avg(peak_speed_kmh::DOUBLE) AS avg_peak_speed_kmh,
       100 * avg(pct_of_vmax) AS avg_intensity_pct, avg(distance_m) AS avg_distance_m,
       avg(duration_sec) AS avg_duration_sec
FROM gold_runs
GROUP BY pitch_zone, position_code
