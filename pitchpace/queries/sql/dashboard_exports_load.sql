SELECT player_id, game_id, period_id, run_id, player_name, team_name, team_short, position_code,
       position_group, stadium_name, pct_of_vmax, distance_m, start_x, start_y
FROM grouped_runs
