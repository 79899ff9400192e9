SELECT t.* EXCLUDE (definition), vmax_kmh, false AS low_confidence
FROM player_run_totals t
JOIN (
    SELECT player_id, max(vmax_kmh) AS vmax_kmh
    FROM vmax_per_game
    WHERE NOT low_confidence
    GROUP BY player_id
) USING (player_id)
WHERE definition = 'per game'
