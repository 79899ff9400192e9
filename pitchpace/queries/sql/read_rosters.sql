SELECT game_id,
       entry ->> '$.player_id' AS player_id,
       entry ->> '$.name' AS player_name,
       entry ->> '$.team_id' AS team_id,
       CASE WHEN json_type(entry, '$.jersey_number') LIKE '%INT'
            THEN TRY_CAST(entry ->> '$.jersey_number' AS INTEGER) END AS jersey_number,
       entry ->> '$.position' AS position_code,
       CASE WHEN json_type(entry, '$.is_starter') = 'BOOLEAN'
            THEN (entry ->> '$.is_starter') = 'true' END AS is_starter
FROM (
    SELECT game_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM valid_rosters
)
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY place DESC) = 1
