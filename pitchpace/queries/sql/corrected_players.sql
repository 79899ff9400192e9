-- The player lookup once the delivered rosters and metadata have replaced those of their games.
WITH entries AS (
    SELECT * FROM rosters
    WHERE game_id NOT IN (SELECT game_id FROM game_verdicts WHERE status = 'loaded')
    UNION ALL BY NAME
    SELECT * FROM delivered_rosters
), sides AS (
    SELECT game_id, 1 AS side, home_team_id AS team_id, home_team_name AS team_name,
           home_team_short AS team_short
    FROM corrected_matches
    UNION ALL
    SELECT game_id, 2, away_team_id, away_team_name, away_team_short FROM corrected_matches
), teams AS (
    SELECT team_id, team_name, team_short
    FROM sides
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_id, side) = 1
)
SELECT player_id, player_name, team_name, team_short, position_code
FROM entries
LEFT JOIN teams USING (team_id)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_id) = 1
