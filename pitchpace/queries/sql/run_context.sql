WITH located AS (
    SELECT * REPLACE (x::DOUBLE AS x, y::DOUBLE AS y)
    FROM current_tracking
    WHERE ball_state = 'alive' AND x IS NOT NULL AND y IS NOT NULL
), gaps AS (
    SELECT a.game_id, a.frame_id, a.player_id, b.player_id AS other_id,
           b.player_id <> 'ball' AND a.team_id <> b.team_id AS is_opponent,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS metres
    FROM located a
    JOIN located b USING (game_id, frame_id)
), surroundings AS (
    SELECT game_id, frame_id, player_id, min(metres) FILTER (other_id = 'ball') AS to_ball,
           min({metres: metres, id: other_id}) FILTER (is_opponent) AS nearest
    FROM gaps
    GROUP BY ALL
)
SELECT r.player_id, r.game_id, r.period_id, run_id, team_id,
       CASE ball_owning_team_id = team_id WHEN true THEN 'in' WHEN false THEN 'out'
            ELSE 'unknown' END AS possession,
       s.to_ball AS ball_distance_start_m, e.to_ball AS ball_distance_end_m,
       s.nearest.id AS opponent_id, s.nearest.metres AS opponent_distance_m,
       (end_x::DOUBLE - start_x::DOUBLE)
           * CASE team_id WHEN home_team_id THEN 1 WHEN away_team_id THEN -1 END AS forward_m
FROM (SELECT *, start_frame_id AS frame_id FROM gold_runs) r
JOIN located USING (game_id, frame_id, player_id)
JOIN surroundings s USING (game_id, frame_id, player_id)
LEFT JOIN (SELECT DISTINCT game_id, home_team_id, away_team_id FROM match_metadata) USING (game_id)
JOIN surroundings e
  ON e.game_id = r.game_id AND e.player_id = r.player_id AND e.frame_id = end_frame_id
