SELECT player_id, vmax_kmh,
       (vmax_kmh::DOUBLE * 0.75)::FLOAT AS relative_threshold_kmh,
       runs_relative, runs_absolute,
       runs_relative - runs_absolute AS run_delta,
       round(1000 * run_delta / nullif(runs_absolute, 0)) / 10 AS pct_change,
       CASE sign(run_delta) WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' ELSE 'unchanged' END
           AS category
FROM (
    SELECT *,
           (SELECT count(*) FROM relative_runs r WHERE r.player_id = v.player_id) AS runs_relative,
           (SELECT count(*) FROM absolute_runs a WHERE a.player_id = v.player_id) AS runs_absolute
    FROM vmax_exact v
    WHERE NOT low_confidence
)
