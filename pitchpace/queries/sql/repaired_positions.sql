-- Live player frames with jumps and short dropouts interpolated between their anchors.
WITH anchors AS (
    SELECT game_id, player_id, frame_id, period_id, x::DOUBLE AS x, y::DOUBLE AS y
    FROM frame_speed
    QUALIFY x IS NOT NULL AND y IS NOT NULL AND NOT coalesce(
        speed_kmh = 45
        AND lead(speed_kmh) OVER (PARTITION BY game_id, player_id ORDER BY frame_id) = 45,
        false
    )
), bridges AS (
    SELECT *, lead(frame_id) OVER series - frame_id AS span,
           lead(x) OVER series - x AS dx, lead(y) OVER series - y AS dy
    FROM anchors
    WINDOW series AS (PARTITION BY game_id, player_id ORDER BY frame_id)
    QUALIFY lead(period_id) OVER series = period_id AND span <= 6
), interpolated AS (
    SELECT game_id, player_id, frame_id + step AS frame_id, period_id,
           x + dx * step / span AS x, y + dy * step / span AS y
    FROM (SELECT *, unnest(range(1, span)) AS step FROM bridges)
), stoppages AS (
    SELECT game_id, frame_id FROM current_tracking WHERE ball_state IS DISTINCT FROM 'alive'
)
SELECT game_id, frame_id, player_id, f.period_id, coalesce(a.x, i.x) AS x, coalesce(a.y, i.y) AS y,
       CASE WHEN a.x IS NOT NULL THEN 'observed'
            WHEN i.x IS NOT NULL THEN 'replaced'
            ELSE 'lost' END AS status
FROM frame_speed f
LEFT JOIN anchors a USING (game_id, player_id, frame_id)
LEFT JOIN interpolated i USING (game_id, player_id, frame_id)
UNION ALL
SELECT game_id, frame_id, player_id, period_id, x, y, 'added'
FROM interpolated
ANTI JOIN frame_speed USING (game_id, player_id, frame_id)
ANTI JOIN stoppages USING (game_id, frame_id)
