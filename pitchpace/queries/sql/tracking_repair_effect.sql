WITH speeds AS (
    SELECT false AS is_after, player_id, game_id, period_id, frame_id, speed_kmh FROM frame_speed
    UNION ALL
    SELECT true, player_id, game_id, period_id, frame_id, speed_kmh FROM tracking_repair
), runs AS (
    SELECT is_after, player_id
    FROM (
        SELECT *, frame_id - row_number() OVER series AS stretch
        FROM speeds
        WHERE speed_kmh >= 20
        WINDOW series AS (PARTITION BY is_after, player_id, game_id ORDER BY frame_id)
    )
    GROUP BY is_after, player_id, game_id, period_id, stretch
    HAVING count(*) >= 25
), measures AS (
    SELECT is_after, player_id,
           list(speed_kmh ORDER BY speed_kmh)[(999 * count(*) + 999) // 1000] AS vmax_kmh,
           (SELECT count(*) FROM runs r WHERE r.is_after = s.is_after AND r.player_id = s.player_id)
               AS n_runs
    FROM speeds s
    WHERE speed_kmh IS NOT NULL
    GROUP BY is_after, player_id
), statuses AS (
    SELECT player_id,
           count(*) FILTER (status = 'observed') AS observed_frames,
           count(*) FILTER (status = 'replaced') AS replaced_frames,
           count(*) FILTER (status = 'added') AS added_frames,
           count(*) FILTER (status = 'lost') AS lost_frames
    FROM tracking_repair
    GROUP BY player_id
)
SELECT s.*, b.vmax_kmh AS vmax_before_kmh, coalesce(b.n_runs, 0) AS runs_before,
       a.vmax_kmh AS vmax_after_kmh, coalesce(a.n_runs, 0) AS runs_after
FROM statuses s
LEFT JOIN measures b ON b.player_id = s.player_id AND NOT b.is_after
LEFT JOIN measures a ON a.player_id = s.player_id AND a.is_after
