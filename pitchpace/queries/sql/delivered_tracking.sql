-- The bronze rows of the games that load, without their load time.
SELECT t.* REPLACE (
    CASE WHEN NOT home_attacks_right THEN -x ELSE x END AS x,
    CASE WHEN NOT home_attacks_right THEN -y ELSE y END AS y
)
FROM read_tracking t
JOIN game_verdicts USING (game_id)
LEFT JOIN (SELECT DISTINCT * FROM period_directions) USING (game_id, period_id)
WHERE status = 'loaded' AND ball_state = 'alive'
