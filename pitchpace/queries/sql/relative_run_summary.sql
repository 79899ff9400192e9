SELECT t.* EXCLUDE (definition), vmax_kmh, low_confidence
FROM player_run_totals t
JOIN vmax_exact USING (player_id)
WHERE definition = 'pooled'
