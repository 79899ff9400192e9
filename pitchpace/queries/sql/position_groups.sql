SELECT player_id, position_code,
       CASE
           WHEN position_code = 'GK' THEN 'GK'
           WHEN position_code IN ('CB', 'LCB', 'RCB', 'LB', 'RB', 'LWB', 'RWB', 'SW') THEN 'DEF'
           WHEN position_code IN ('CDM', 'CM', 'LCM', 'RCM', 'CAM', 'LAM', 'RAM', 'LM', 'RM')
               THEN 'MID'
           WHEN position_code IN ('LW', 'RW', 'LF', 'RF', 'CF', 'SS', 'ST') THEN 'FWD'
           ELSE 'UNK'
       END AS position_group
FROM rosters
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_id) = 1
