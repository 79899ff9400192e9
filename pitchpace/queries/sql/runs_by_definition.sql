-- The runs of every definition: 25 or more consecutive qualifying frames within one period.
SELECT definition, player_id, game_id, period_id, run_id,
       min(frame_id) AS start_frame_id,
       max(frame_id) AS end_frame_id,
       count(*) / 25 AS duration_sec,
       max(speed_kmh) AS peak_speed_kmh,
       avg(speed_kmh::DOUBLE) AS mean_speed_kmh,
       max(vmax_kmh) AS vmax_kmh,
       max(speed_kmh)::DOUBLE / nullif(max(vmax_kmh)::DOUBLE, 0) AS pct_of_vmax,
       avg(speed_kmh::DOUBLE) * (count(*) / 25) / 3.6 AS distance_m,
       arg_min(x, frame_id) AS start_x,
       arg_min(y, frame_id) AS start_y,
       arg_max(x, frame_id) AS end_x,
       arg_max(y, frame_id) AS end_y
FROM numbered_stretches
GROUP BY definition, player_id, game_id, period_id, run_id
HAVING count(*) >= 25
