SELECT pitch_zone, count(*) AS n_runs, avg(peak_speed_kmh::DOUBLE) AS avg_peak_speed_kmh,
       100 * avg(pct_of_vmax) AS avg_intensity_pct, avg(distance_m) AS avg_distance_m,
       avg(duration_sec) AS avg_duration_sec
FROM runs_per_third
GROUP BY pitch_zone
