WITH shown AS (
    SELECT game_id, peak_speed_kmh,
           3 * len([edge FOR edge IN [-17.5, 17.5] IF edge::FLOAT < start_x])
             + len([edge FOR edge IN [-11.33, 11.33] IF edge::FLOAT < start_y]) AS cell
    FROM gold_runs
    WHERE pct_of_vmax >= 0.8
)
SELECT game_id, (cell // 3)::INTEGER AS x_index, (cell % 3)::INTEGER AS y_index,
       count(peak_speed_kmh) AS n_runs,
       100 * n_runs / sum(n_runs) OVER (PARTITION BY game_id) AS pct_of_runs,
       n_runs / max(n_runs) OVER (PARTITION BY game_id) AS intensity,
       coalesce(avg(peak_speed_kmh::DOUBLE), 0) AS avg_peak_speed_kmh
FROM (SELECT DISTINCT game_id, unnest(range(9)) AS cell FROM shown)
LEFT JOIN shown USING (game_id, cell)
GROUP BY game_id, cell
