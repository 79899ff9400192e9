SELECT count(*) AS total_frames,
       count(*) FILTER (speed_kmh >= 20) AS frames_absolute_def,
       count(*) FILTER (is_high_speed) AS frames_relative_def,
       100 * frames_absolute_def / nullif(total_frames, 0) AS absolute_pct,
       100 * frames_relative_def / nullif(total_frames, 0) AS relative_pct,
       frames_relative_def - frames_absolute_def AS additional_frames_captured
FROM silver_build
WHERE speed_kmh IS NOT NULL
