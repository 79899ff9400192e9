-- The high-speed frames under every definition in use, so that runs are cut in one place.
SELECT 'flat' AS definition, *, NULL::FLOAT AS vmax_kmh
FROM frame_speed
WHERE speed_kmh >= 20
UNION ALL
SELECT 'flat across periods', * REPLACE (1 AS period_id), NULL
FROM frame_speed
WHERE speed_kmh >= 20
UNION ALL
SELECT 'pooled', s.*, vmax_kmh
FROM frame_speed s
JOIN vmax_exact USING (player_id)
WHERE NOT low_confidence AND speed_kmh >= (vmax_kmh::DOUBLE * 0.75)::FLOAT
UNION ALL
SELECT 'per game', s.*, vmax_kmh
FROM frame_speed s
JOIN vmax_per_game USING (player_id, game_id)
WHERE NOT low_confidence AND speed_kmh >= (vmax_kmh::DOUBLE * 0.75)::FLOAT
UNION ALL
SELECT 'silver at ' || threshold_percent, s.*, vmax_kmh
FROM frame_speed s
JOIN (
    SELECT *, unnest(range(60, 100, 5)) AS threshold_percent FROM silver_vmax
) USING (player_id)
WHERE NOT low_confidence
  AND speed_kmh::DOUBLE >= floor(vmax_kmh::DOUBLE * threshold_percent + 0.5) / 100
