SELECT player_id, count(*) AS runs_absolute, count(DISTINCT game_id) AS n_games_absolute
FROM runs_by_definition
WHERE definition = 'flat across periods'
GROUP BY player_id
