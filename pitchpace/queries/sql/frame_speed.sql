SELECT game_id, frame_id, player_id, period_id, x, y, speed_kmh FROM live_speeds
