-- The runs that start on the pitch or just behind a goal line, with the dashboard's third.
SELECT *,
       CASE
           WHEN start_x <= -17.5 THEN 'Defensive third'
           WHEN start_x <= 17.5 THEN 'Middle third'
           ELSE 'Attacking third'
       END AS pitch_zone
FROM grouped_runs
WHERE start_x > -53 AND start_x <= 53
