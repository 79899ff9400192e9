-- The live bronze rows of the provider that tracks shirts, without their load time.
WITH lines AS (
    SELECT match_id, line_no, TRY_CAST(line_text AS JSON) AS line,
           CASE WHEN json_type(line, '$.frame') LIKE '%INT'
                THEN TRY_CAST(line ->> '$.frame' AS BIGINT) END AS frame_id,
           CASE WHEN json_type(line, '$.period') LIKE '%INT'
                THEN TRY_CAST(line ->> '$.period' AS INTEGER) END AS period_id
    FROM provider_lines
    WHERE trim(line_text, ' ') <> ''
), loaded AS (
    SELECT DISTINCT *
    FROM provider_matches
    WHERE isfinite(pitch_length) AND pitch_length > 0 AND isfinite(pitch_width) AND pitch_width > 0
      AND match_id NOT IN (SELECT match_id FROM lines WHERE frame_id IS NULL OR period_id IS NULL)
), frames AS (
    SELECT *
    FROM lines
    JOIN loaded USING (match_id)
    QUALIFY row_number() OVER (PARTITION BY match_id, frame_id ORDER BY line_no DESC) = 1
), shirts AS (
    SELECT *, CASE WHEN json_type(entry, '$.shirt') LIKE '%INT'
                   THEN TRY_CAST(entry ->> '$.shirt' AS INTEGER) END AS shirt
    FROM (
        SELECT match_id, frame_id, side, unnest(entries) AS entry,
               generate_subscripts(entries, 1) AS place
        FROM (
            SELECT *, 'home' AS side, json_extract(line, '$.home[*]') AS entries FROM frames
            UNION ALL
            SELECT *, 'away', json_extract(line, '$.away[*]') FROM frames
        )
    )
), placed AS (
    SELECT match_id, frame_id, side, entry, player_id::VARCHAR AS wearer
    FROM shirts
    JOIN (SELECT DISTINCT * FROM provider_lineups) USING (match_id, side, shirt)
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, frame_id, wearer ORDER BY side, place DESC) = 1
    UNION ALL
    SELECT match_id, frame_id, 'ball', line -> '$.ball', 'ball'
    FROM frames
    WHERE json_type(line, '$.ball') <> 'NULL'
), measured AS (
    SELECT *, if(list_contains(home_left_periods, period_id), -1, 1) AS facing,
           TRY_CAST((entry -> '$.u')::VARCHAR AS DOUBLE) AS u,
           TRY_CAST((entry -> '$.v')::VARCHAR AS DOUBLE) AS v,
           MAP {'home': home_team_id::VARCHAR, 'away': away_team_id::VARCHAR} AS teams
    FROM placed
    JOIN frames USING (match_id, frame_id)
)
SELECT match_id::VARCHAR AS game_id, frame_id, wearer AS player_id, period_id,
       round(TRY_CAST((line -> '$.clock')::VARCHAR AS DOUBLE) * 1000)::BIGINT AS timestamp_ms,
       'alive' AS ball_state, teams[line ->> '$.possession'] AS ball_owning_team_id,
       if(side = 'ball', 'ball', teams[side]) AS team_id,
       (facing * ((u - 0.5) * pitch_length))::FLOAT AS x,
       (facing * ((0.5 - v) * pitch_width))::FLOAT AS y,
       if(side = 'ball', TRY_CAST((entry -> '$.h')::VARCHAR AS DOUBLE), NULL)::FLOAT AS z
FROM measured
WHERE (line -> '$.in_play')::VARCHAR = 'true'
