SELECT pitch_zone, position_group, count(*) AS n_runs
FROM runs_per_third
GROUP BY pitch_zone, position_group
