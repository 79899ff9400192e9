SELECT r.* REPLACE (
    p.player_name AS player_name, p.team_name AS team_name, p.team_short AS team_short,
    p.position_code AS position_code, m.match_date AS match_date,
    m.home_team_name AS home_team_name, m.away_team_name AS away_team_name,
    m.competition_name AS competition_name, m.stadium_name AS stadium_name,
    m.match_week AS match_week
)
FROM gold_runs r
LEFT JOIN corrected_players p ON p.player_id = r.player_id
LEFT JOIN corrected_matches m ON m.game_id = r.game_id
