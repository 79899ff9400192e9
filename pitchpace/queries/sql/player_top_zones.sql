SELECT player_id,
       row_number() OVER (PARTITION BY player_id ORDER BY n_runs DESC, y_index DESC, x_index DESC)
           AS list_rank,
       x_index, y_index, n_runs, pct_of_runs,
       ['right channel', 'right half-space', 'central channel', 'left half-space',
        'left channel'][y_index + 1] AS channel_name,
       ['defensive third', 'middle third', 'attacking third'][x_index // 2 + 1] AS third_name
FROM player_zone_grid
WHERE n_runs > 0
QUALIFY list_rank <= 3
