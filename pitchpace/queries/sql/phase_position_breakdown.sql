SELECT filter_id, match_round, position_group, count(*) AS total_runs, n_games,
       count(*) / n_games AS runs_per_game
FROM runs_per_phase
GROUP BY filter_id, match_round, position_group, n_games
