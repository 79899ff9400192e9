SELECT filter_id,
       least(30 * (run_delta - range_low) // greatest(range_high - range_low, 1), 29)::INTEGER
           AS bin_index,
       category, count(*) AS n_players, range_low, range_high
FROM (
    SELECT *,
           min(run_delta) OVER (PARTITION BY filter_id) AS range_low,
           max(run_delta) OVER (PARTITION BY filter_id) AS range_high
    FROM dynamic_comparison
)
GROUP BY ALL
