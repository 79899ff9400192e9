-- Live player frames with their speed, found by joining each frame to the one before.
SELECT * EXCLUDE (kmh), CASE WHEN kmh > 45 THEN 45 ELSE kmh END::FLOAT AS speed_kmh
FROM (
    SELECT f.*,
           sqrt((f.x::DOUBLE - p.x::DOUBLE) * (f.x::DOUBLE - p.x::DOUBLE)
              + (f.y::DOUBLE - p.y::DOUBLE) * (f.y::DOUBLE - p.y::DOUBLE)) * 25 * 3.6::DOUBLE AS kmh
    FROM live_player_frames f
    LEFT JOIN live_player_frames p
        ON p.game_id = f.game_id AND p.player_id = f.player_id AND p.frame_id = f.frame_id - 1
)
