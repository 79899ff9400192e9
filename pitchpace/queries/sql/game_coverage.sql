SELECT game_id, count(*) AS n_frames, count(DISTINCT player_id) AS n_players
FROM current_tracking
WHERE ball_state = 'alive'
GROUP BY game_id
