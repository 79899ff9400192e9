SELECT *,
       round(100 * (metric_value - min(metric_value) OVER peers)
             / (max(metric_value) OVER peers - min(metric_value) OVER peers + 1e-9), 1) AS score
FROM (
    SELECT filter_id, position_group,
           unnest(['avg_runs_per_game', 'avg_vmax_kmh', 'avg_distance_per_game_m',
                   'avg_intensity_pct', 'avg_peak_speed_kmh']) AS metric,
           unnest([avg_runs_per_game, avg_vmax_kmh, avg_distance_per_game_m,
                   avg_intensity_pct, avg_peak_speed_kmh]) AS metric_value
    FROM position_profile
)
WINDOW peers AS (PARTITION BY filter_id, metric)
