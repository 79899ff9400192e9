WITH shown AS (
    SELECT player_id, run_id,
           5 * len([edge FOR edge IN [-35, -17.5, 0, 17.5, 35] IF edge::FLOAT < start_x])
             + len([edge FOR edge IN [-20.4, -6.8, 6.8, 20.4] IF edge::FLOAT < start_y]) AS cell
    FROM gold_runs
    WHERE pct_of_vmax >= 0.8
)
SELECT player_id, (cell // 5)::INTEGER AS x_index, (cell % 5)::INTEGER AS y_index,
       count(run_id) AS n_runs,
       100 * n_runs / sum(n_runs) OVER (PARTITION BY player_id) AS pct_of_runs,
       n_runs / max(n_runs) OVER (PARTITION BY player_id) AS intensity
FROM (SELECT DISTINCT player_id, unnest(range(30)) AS cell FROM shown)
LEFT JOIN shown USING (player_id, cell)
GROUP BY player_id, cell
