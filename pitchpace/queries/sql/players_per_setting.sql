-- The trusted players whom each setting selects by team, position group and number of games.
SELECT filter_id, threshold_pct, player_id, position_group
FROM gold_comparison
JOIN position_groups USING (player_id)
JOIN report_filters
    ON n_games >= min_games
    AND team_short IS NOT NULL
    AND (teams IS NULL OR list_contains(teams, team_short))
    AND list_contains(positions, position_group)
