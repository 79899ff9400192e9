SELECT game_id, period_id, min(frame_id) AS start_frame_id, max(frame_id) AS end_frame_id,
       min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
       count(DISTINCT frame_id) AS tracked_frames
FROM read_tracking
JOIN game_verdicts USING (game_id)
WHERE status = 'loaded'
GROUP BY game_id, period_id
