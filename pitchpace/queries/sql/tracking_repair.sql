SELECT * EXCLUDE (kmh), CASE WHEN kmh > 45 THEN 45 ELSE kmh END::FLOAT AS speed_kmh
FROM (
    SELECT f.*,
           sqrt((f.x - p.x) * (f.x - p.x) + (f.y - p.y) * (f.y - p.y)) * 25 * 3.6::DOUBLE AS kmh
    FROM repaired_positions f
    LEFT JOIN repaired_positions p
        ON p.game_id = f.game_id AND p.player_id = f.player_id AND p.frame_id = f.frame_id - 1
)
