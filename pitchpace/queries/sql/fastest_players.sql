SELECT row_number() OVER (ORDER BY vmax_kmh DESC, player_id) AS list_rank,
       * EXCLUDE (low_confidence)
FROM silver_vmax
WHERE NOT low_confidence
QUALIFY list_rank <= 20
