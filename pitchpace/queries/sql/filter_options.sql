WITH team_options AS (
    SELECT filter_id,
           unnest((SELECT list(DISTINCT team_short) FROM gold_player_summary)) AS team_short
    FROM report_filters
)
SELECT filter_id, 'team' AS option_kind, team_short AS option_value, team_short AS option_label,
       row_number() OVER (PARTITION BY filter_id ORDER BY team_short) AS list_rank
FROM team_options
WHERE team_short IS NOT NULL
UNION ALL
SELECT filter_id, 'player', player_id, player_name,
       row_number() OVER (PARTITION BY filter_id ORDER BY runs_per_game_dynamic DESC, player_id)
FROM dynamic_player_summary
WHERE player_name IS NOT NULL
