SELECT player_id,
       (speeds[below] + (speeds[ceil(h)::BIGINT + 1] - speeds[below]) * (h - floor(h)))::FLOAT
           AS vmax_kmh,
       len(speeds) AS frame_count,
       len(speeds) < 250 AS low_confidence
FROM (
    SELECT player_id, list_sort(list(speed_kmh::DOUBLE)) AS speeds,
           0.995::DOUBLE * (count(*) - 1) AS h, floor(h)::BIGINT + 1 AS below
    FROM frame_speed
    WHERE speed_kmh IS NOT NULL
    GROUP BY player_id
)
