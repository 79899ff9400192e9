WITH windows AS (
    SELECT player_id, game_id, window_sec, low_confidence, period_id, frame_id AS start_frame_id,
           sum(speed_kmh::DOUBLE / 90) OVER ahead AS distance_m,
           count(*) OVER ahead AS tracked_frames,
           (sum(is_high_speed::INTEGER) OVER ahead)::BIGINT AS high_speed_frames,
           sum(if(is_high_speed, speed_kmh::DOUBLE / 90, 0)) OVER ahead AS high_speed_distance_m
    FROM silver_build, (VALUES (10), (60), (300)) lengths(window_sec)
    WHERE speed_kmh IS NOT NULL
    WINDOW ahead AS (
        PARTITION BY player_id, game_id, period_id, window_sec ORDER BY frame_id
        RANGE BETWEEN CURRENT ROW AND 25 * window_sec - 1 FOLLOWING
    )
)
SELECT player_id, game_id, window_sec, low_confidence,
       max(distance_m) OVER (PARTITION BY player_id, game_id, window_sec) AS peak_distance_m,
       period_id, start_frame_id, tracked_frames, high_speed_frames, high_speed_distance_m
FROM windows
QUALIFY row_number() OVER (
    PARTITION BY player_id, game_id, window_sec ORDER BY high_speed_frames DESC, start_frame_id
) = 1
