WITH loads AS (
    SELECT player_id, game_id, low_confidence, tracked_sec, coalesce(n, 0) AS n_runs,
           coalesce(metres, 0) AS run_distance_m, n_runs * 5400 / tracked_sec AS runs_per_90_min,
           TRY_CAST(regexp_extract(match_date, '^\d{4}-\d{2}-\d{2}') AS DATE) AS match_day
    FROM (
        SELECT player_id, game_id, low_confidence, count(*) / 25 AS tracked_sec
        FROM silver_build
        WHERE speed_kmh IS NOT NULL
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT player_id, game_id, count(*) AS n, sum(distance_m) AS metres
        FROM gold_runs
        GROUP BY ALL
    ) USING (player_id, game_id)
    LEFT JOIN (SELECT DISTINCT game_id, match_date FROM match_metadata) USING (game_id)
)
SELECT a.*,
       sum(b.run_distance_m) FILTER (a.match_day - b.match_day < 7) AS run_distance_7d_m,
       sum(b.run_distance_m) FILTER (a.match_day - b.match_day < 28) AS run_distance_28d_m,
       min(nullif(a.match_day - b.match_day, 0))::INTEGER AS rest_days
FROM loads a
LEFT JOIN loads b ON a.player_id = b.player_id AND b.match_day <= a.match_day
GROUP BY ALL
