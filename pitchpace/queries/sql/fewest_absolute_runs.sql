SELECT row_number() OVER (ORDER BY runs_absolute, player_id) AS list_rank, *
FROM absolute_run_counts
QUALIFY list_rank <= 10
