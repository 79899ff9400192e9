SELECT game_id, player_id, period_id, floor(timestamp_ms / 60000)::BIGINT AS period_minute,
       count(*) AS n_frames,
       sum(speed_kmh::DOUBLE / 90) AS distance_m,
       max(speed_kmh) AS peak_speed_kmh,
       count(*) FILTER (is_high_speed) AS high_speed_frames,
       coalesce(sum(speed_kmh::DOUBLE / 90) FILTER (is_high_speed), 0) AS high_speed_distance_m
FROM silver_build
WHERE speed_kmh IS NOT NULL
GROUP BY game_id, player_id, period_id, period_minute
