WITH both_kinds AS (
    SELECT true AS is_relative, player_id, game_id, start_frame_id, end_frame_id, distance_m
    FROM gold_runs
    UNION ALL
    SELECT false, player_id, game_id, start_frame_id, end_frame_id, distance_m FROM absolute_runs
), run_frames AS (
    SELECT *,
           count(DISTINCT is_relative) OVER (PARTITION BY player_id, game_id, frame_id) = 2
               AS shared
    FROM (SELECT *, unnest(range(start_frame_id, end_frame_id + 1)) AS frame_id FROM both_kinds)
), judged AS (
    SELECT is_relative, player_id, distance_m, NOT bool_or(shared) AS alone
    FROM run_frames
    GROUP BY is_relative, player_id, game_id, start_frame_id, distance_m
)
SELECT player_id,
       count(*) FILTER (is_relative) AS runs_relative,
       count(*) FILTER (NOT is_relative) AS runs_absolute,
       count(*) FILTER (is_relative AND alone) AS relative_only_runs,
       count(*) FILTER (NOT is_relative AND alone) AS absolute_only_runs,
       (SELECT count(DISTINCT (game_id, frame_id))
        FROM run_frames f
        WHERE shared AND f.player_id = v.player_id) AS shared_frames,
       coalesce(sum(distance_m) FILTER (is_relative AND alone), 0) AS relative_only_distance_m
FROM silver_vmax v
LEFT JOIN judged USING (player_id)
WHERE NOT low_confidence
GROUP BY player_id
