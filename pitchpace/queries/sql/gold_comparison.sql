WITH counted AS (
    SELECT v.*,
           coalesce(r.n_games, 0) AS n_games,
           coalesce(a.runs_absolute, 0) AS runs_absolute,
           coalesce(r.n_runs, 0) AS runs_relative
    FROM silver_vmax v
    LEFT JOIN absolute_run_counts a USING (player_id)
    LEFT JOIN (
        SELECT player_id, count(*) AS n_runs, count(DISTINCT game_id) AS n_games
        FROM gold_runs
        GROUP BY player_id
    ) r USING (player_id)
    WHERE NOT low_confidence
)
SELECT player_id, player_name, team_name, team_short, position_code, jersey_number,
       round(vmax_kmh::DOUBLE, 2) AS vmax_kmh,
       speed_threshold_kmh AS threshold_kmh,
       n_games, runs_absolute, runs_relative,
       runs_relative - runs_absolute AS run_delta,
       round(1000 * run_delta / nullif(runs_absolute, 0)) / 10 AS pct_change,
       CASE sign(run_delta) WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' ELSE 'unchanged' END
           AS category,
       round(100 * runs_absolute / greatest(n_games, 1)) / 100 AS runs_per_game_absolute,
       round(100 * runs_relative / greatest(n_games, 1)) / 100 AS runs_per_game_relative
FROM counted
LEFT JOIN player_lookup USING (player_id)
