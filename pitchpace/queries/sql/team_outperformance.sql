SELECT team_name, team_short,
       sum(runs_relative)::BIGINT AS total_runs_relative,
       sum(runs_absolute)::BIGINT AS total_runs_absolute,
       sum(run_delta)::BIGINT AS total_run_delta,
       100 * total_run_delta / nullif(total_runs_absolute, 0) AS pct_outperformance,
       count(*) FILTER (category = 'gained') AS players_who_gained,
       count(*) FILTER (category = 'lost') AS players_who_lost,
       count(*) AS n_players
FROM gold_comparison
GROUP BY team_name, team_short
