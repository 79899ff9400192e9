WITH recounted AS (
    SELECT filter_id, player_id, p.position_group, count(run_id) AS n_runs
    FROM players_per_setting p
    LEFT JOIN qualifying_runs USING (filter_id, player_id)
    GROUP BY ALL
)
SELECT filter_id, player_id,
       row_number() OVER (
           PARTITION BY filter_id ORDER BY abs(n_runs - runs_absolute) DESC, player_id
       ) AS list_rank,
       player_name, team_name, team_short, position_group, vmax_kmh, threshold_kmh, runs_relative,
       runs_absolute AS runs_absolute_dynamic,
       n_runs AS runs_relative_dynamic,
       n_runs - runs_absolute AS run_delta,
       100 * (n_runs - runs_absolute) / greatest(runs_absolute, 1) AS pct_change,
       CASE sign(n_runs - runs_absolute)
           WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' ELSE 'unchanged'
       END AS category
FROM recounted
JOIN gold_comparison USING (player_id)
