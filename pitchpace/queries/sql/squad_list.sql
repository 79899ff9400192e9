SELECT row_number() OVER (ORDER BY team_name NULLS FIRST, position_code NULLS FIRST, player_id)
           AS list_rank,
       player_id, player_name, team_name, team_short, position_code, jersey_number, is_starter
FROM player_lookup
QUALIFY list_rank <= 20
