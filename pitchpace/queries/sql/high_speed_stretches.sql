SELECT player_id, game_id, frame_id, period_id, x, y, speed_kmh, run_id
FROM numbered_stretches
WHERE definition = 'silver at 80'
