-- Per game, what bronze holds once the delivery has been appended to the loaded tracking.
SELECT game_id, count(*) AS n_rows, min(frame_id) AS first_frame_id, max(frame_id) AS last_frame_id
FROM (
    SELECT game_id, frame_id FROM tracking_frames
    UNION ALL
    SELECT game_id, frame_id FROM delivered_tracking
)
GROUP BY game_id
