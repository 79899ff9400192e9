SELECT filter_id, player_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY runs_per_game_dynamic DESC, player_id)
           AS list_rank,
       player_name || ' (' || team_short || ')' AS player_label,
       position_group, runs_per_game_dynamic
FROM dynamic_player_summary
QUALIFY list_rank <= 20
