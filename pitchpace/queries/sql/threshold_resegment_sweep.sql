SELECT threshold_percent,
       (SELECT count(*)
        FROM qualifying_frames f
        WHERE f.definition = 'silver at ' || threshold_percent) AS flagged_frames,
       count(run_id) AS n_runs,
       count(DISTINCT player_id) AS n_players,
       coalesce(sum(distance_m), 0) AS total_distance_m,
       (SELECT count(*) FROM gold_runs g WHERE g.pct_of_vmax >= threshold_percent / 100)
           AS stored_runs_kept
FROM slider_positions
LEFT JOIN runs_by_definition ON definition = 'silver at ' || threshold_percent
GROUP BY threshold_percent
