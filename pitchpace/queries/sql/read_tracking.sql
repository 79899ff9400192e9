-- Numbers are cast from their JSON text, in which a string keeps its quotes and so becomes null.
WITH last_sent AS (
    SELECT *, json_extract(line, '$.players[*]') AS entries
    FROM judged_lines
    WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY game_id, frame_id ORDER BY line_no DESC) = 1
), placed AS (
    SELECT game_id, frame_id, entry ->> '$.player_id' AS player_id,
           entry ->> '$.team_id' AS team_id, entry
    FROM (
        SELECT game_id, frame_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM last_sent
    )
    WHERE player_id <> 'ball'
    QUALIFY row_number() OVER (PARTITION BY game_id, frame_id, player_id ORDER BY place DESC) = 1
    UNION ALL
    SELECT game_id, frame_id, 'ball', 'ball', line -> '$.ball'
    FROM last_sent
    WHERE json_type(line, '$.ball') <> 'NULL'
)
SELECT game_id, frame_id, player_id, period_id,
       TRY_CAST((line -> '$.timestamp_ms')::VARCHAR AS BIGINT) AS timestamp_ms,
       line ->> '$.ball_state' AS ball_state,
       line ->> '$.ball_owning_team_id' AS ball_owning_team_id,
       team_id,
       TRY_CAST((entry -> '$.x')::VARCHAR AS FLOAT) AS x,
       TRY_CAST((entry -> '$.y')::VARCHAR AS FLOAT) AS y,
       TRY_CAST((entry -> '$.z')::VARCHAR AS FLOAT) AS z
FROM placed
JOIN last_sent USING (game_id, frame_id)
