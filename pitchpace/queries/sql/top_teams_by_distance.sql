SELECT filter_id, team_name, team_short,
       row_number() OVER (
           PARTITION BY filter_id
           ORDER BY round(avg_distance_per_game_m, 6) DESC, team_name, team_short
       ) AS list_rank,
       avg_distance_per_game_m
FROM team_profile
QUALIFY list_rank <= 16
