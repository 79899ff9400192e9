SELECT threshold_percent, player_id, vmax_kmh,
       vmax_kmh * threshold_percent / 100 AS threshold_at_pct,
       threshold_at_pct <= 20 AS at_or_below_standard,
       threshold_at_pct - 20 AS new_threshold_vs_20,
       2000 / threshold_percent AS break_even_vmax_kmh
FROM (SELECT *, unnest(range(60, 100, 5))::INTEGER AS threshold_percent FROM gold_comparison)
