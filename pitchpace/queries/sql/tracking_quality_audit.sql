WITH observations AS (
    SELECT game_id, count(*) AS n_rows,
           min(ingested_at) > min(min(ingested_at)) OVER (PARTITION BY game_id) AS is_late
    FROM tracking_frames
    GROUP BY game_id, frame_id, player_id
), loads AS (
    SELECT game_id, sum(n_rows)::BIGINT AS stored_rows, stored_rows - count(*) AS surplus_rows,
           count(*) FILTER (is_late) AS late_observations
    FROM observations
    GROUP BY game_id
), stepped AS (
    SELECT *,
           frame_id - lag(frame_id) OVER (PARTITION BY game_id, player_id ORDER BY frame_id) AS step
    FROM frame_speed
)
SELECT loads.*,
       count(frame_id) AS live_rows,
       count(frame_id) FILTER (x IS NULL OR y IS NULL) AS missing_position_rows,
       count(x + y) FILTER (abs(x) > 52.5 OR abs(y) > 34) AS off_pitch_rows,
       count(*) FILTER (step > 1) AS gaps,
       count(*) FILTER (speed_kmh = 45) AS capped_rows
FROM loads
LEFT JOIN stepped USING (game_id)
GROUP BY ALL
