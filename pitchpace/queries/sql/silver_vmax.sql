SELECT player_id, speed_kmh AS vmax_kmh, n AS frame_count, n < 250 AS low_confidence,
       floor(speed_kmh::DOUBLE * 80 + 0.5) / 100 AS speed_threshold_kmh
FROM ranked_speeds
WHERE place = (999 * n + 999) // 1000
