SELECT game_id,
       row_number() OVER (ORDER BY match_date NULLS LAST, game_id) AS list_rank,
       left(match_date, 10) AS match_day,
       match_week,
       CASE WHEN match_week <= 3 THEN 'Group Stage' WHEN match_week > 3 THEN 'Knockout' END
           AS match_round,
       home_team_short || ' vs ' || away_team_short || '  ·  W' || match_week
           || CASE WHEN match_week <= 3 THEN '  (GR)' ELSE '  (KN)' END AS match_label,
       home_team_name, away_team_name, stadium_name
FROM (SELECT DISTINCT * FROM match_metadata)
