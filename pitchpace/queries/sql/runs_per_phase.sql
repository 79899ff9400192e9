-- Each setting's selected runs with their phase and the number of all matches in that phase.
SELECT r.*, match_round, n_games
FROM runs_per_setting r
JOIN (
    SELECT game_id, match_round, count(*) OVER (PARTITION BY match_round) AS n_games FROM match_list
) USING (game_id)
WHERE is_selected AND match_round IS NOT NULL
