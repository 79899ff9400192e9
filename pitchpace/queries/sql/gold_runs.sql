SELECT r.* EXCLUDE (definition), player_name, team_name, team_short, position_code, match_date,
       home_team_name, away_team_name, competition_name, stadium_name, match_week
FROM runs_by_definition r
LEFT JOIN player_lookup USING (player_id)
LEFT JOIN (SELECT DISTINCT * FROM match_metadata) USING (game_id)
WHERE definition = 'silver at 80'
