-- The latest load of every game, frame and player, with unusable coordinates as null.
SELECT game_id, frame_id, player_id, period_id, timestamp_ms, ball_state, ball_owning_team_id,
       team_id,
       CASE WHEN isfinite(x) THEN x END AS x,
       CASE WHEN isfinite(y) THEN y END AS y,
       CASE WHEN isfinite(z) THEN z END AS z,
       ingested_at
FROM tracking_frames
QUALIFY row_number() OVER (PARTITION BY game_id, frame_id, player_id ORDER BY ingested_at DESC) = 1
