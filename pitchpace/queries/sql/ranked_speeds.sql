-- Each player's n speeds in ascending order, numbered from 1.
SELECT player_id, speed_kmh,
       row_number() OVER (PARTITION BY player_id ORDER BY speed_kmh) AS place,
       count(*) OVER (PARTITION BY player_id) AS n
FROM frame_speed
WHERE speed_kmh IS NOT NULL
