SELECT filter_id, team_name, team_short,
       sum(runs_relative)::BIGINT AS total_runs_relative,
       sum(runs_absolute_dynamic)::BIGINT AS total_runs_absolute,
       sum(run_delta)::BIGINT AS total_run_delta,
       100 * (total_runs_relative - total_runs_absolute) / greatest(total_runs_absolute, 1)
           AS pct_outperformance,
       count(*) FILTER (category = 'gained') AS players_gained,
       count(*) FILTER (category = 'lost') AS players_lost,
       count(player_name) AS n_players
FROM dynamic_comparison
WHERE team_name IS NOT NULL
GROUP BY filter_id, team_name, team_short
