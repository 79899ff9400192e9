SELECT 'gold_player_summary' AS export_name, count(*) AS n_rows,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM gold_player_summary)) AS header_line
FROM gold_player_summary
UNION ALL
SELECT 'gold_comparison', count(*),
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM gold_comparison))
FROM gold_comparison
UNION ALL
SELECT 'gold_runs', count(*), (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM gold_runs))
FROM gold_runs
UNION ALL
SELECT 'absolute_run_counts', count(*), 'player_id,runs_absolute,n_games_absolute'
FROM absolute_run_counts
UNION ALL
SELECT 'match_metadata', count(DISTINCT game_id),
       'game_id,match_date,home_team_name,home_team_short,away_team_name,away_team_short,'
           || 'stadium_name,match_week,competition_name'
FROM match_metadata
