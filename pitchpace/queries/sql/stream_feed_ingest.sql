SELECT game_id,
       count(*) FILTER (is_good) AS good_lines,
       count(*) FILTER (is_bad) AS bad_lines,
       count(DISTINCT frame_id) FILTER (is_good) AS n_frames,
       (SELECT count(*) FROM read_tracking t WHERE t.game_id = l.game_id) AS n_rows,
       min(frame_id) FILTER (is_good) AS first_frame_id,
       max(frame_id) FILTER (is_good) AS last_frame_id
FROM judged_lines l
GROUP BY game_id
