WITH volume AS (
    SELECT filter_id, count(player_id) AS n_players, avg(vmax_kmh) AS avg_vmax_kmh,
           avg(runs_per_game_dynamic) AS avg_runs_per_game,
           max(tournament_peak_speed_kmh) AS top_speed_kmh,
           count(*) FILTER (threshold_at_pct < 20) AS players_below_20,
           100 * players_below_20 / greatest(n_players, 1) AS pct_below_20
    FROM report_filters
    LEFT JOIN dynamic_player_summary USING (filter_id)
    GROUP BY filter_id
)
SELECT volume.*,
       count(*) FILTER (category = 'gained') AS players_gained,
       count(*) FILTER (category = 'lost') AS players_lost,
       count(*) FILTER (category = 'unchanged') AS players_unchanged
FROM volume
LEFT JOIN dynamic_comparison USING (filter_id)
GROUP BY ALL
