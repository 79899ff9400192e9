-- The qualifying frames of every definition, each with the number of its unbroken stretch.
SELECT *, dense_rank() OVER (PARTITION BY definition, player_id, game_id ORDER BY island) AS run_id
FROM (
    SELECT *,
           frame_id - row_number() OVER (
               PARTITION BY definition, player_id, game_id ORDER BY frame_id
           ) AS island
    FROM qualifying_frames
)
