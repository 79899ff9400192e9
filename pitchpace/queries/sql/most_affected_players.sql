SELECT row_number() OVER (ORDER BY abs(run_delta) DESC, player_id) AS list_rank,
       player_id, player_name, team_name, position_code, vmax_kmh, threshold_kmh, runs_absolute,
       runs_relative, run_delta, pct_change, category
FROM gold_comparison
QUALIFY list_rank <= 30
