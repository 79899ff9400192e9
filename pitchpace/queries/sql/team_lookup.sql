SELECT team_id, team_name, team_short
FROM (
    SELECT game_id, 1 AS side, home_team_id AS team_id, home_team_name AS team_name,
           home_team_short AS team_short
    FROM match_metadata
    UNION ALL
    SELECT game_id, 2, away_team_id, away_team_name, away_team_short FROM match_metadata
)
WHERE team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_id, side) = 1
