SELECT player_id, player_name, team_id, team_name, team_short, jersey_number, position_code,
       is_starter
FROM rosters
LEFT JOIN team_lookup USING (team_id)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_id) = 1
