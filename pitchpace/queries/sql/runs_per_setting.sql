-- Every run that reaches a setting's threshold, and whether the setting's other controls admit it.
SELECT filter_id, r.*,
       f.game_id IS NULL OR f.game_id = r.game_id AS is_in_match,
       coalesce(
           team_short IS NOT NULL
           AND (teams IS NULL OR list_contains(teams, team_short))
           AND list_contains(positions, position_group),
           false
       ) AS is_selected
FROM report_filters f
JOIN grouped_runs r ON pct_of_vmax >= threshold_pct
