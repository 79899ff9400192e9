SELECT category, count(*) AS n_players FROM gold_comparison GROUP BY category
