WITH shown AS (
    SELECT filter_id, peak_speed_kmh,
           3 * len([edge FOR edge IN [-17.5, 17.5] IF edge::FLOAT < start_x])
             + len([edge FOR edge IN [-11.33, 11.33] IF edge::FLOAT < start_y]) AS cell
    FROM qualifying_runs
    QUALIFY is_selected = bool_or(is_selected) OVER (PARTITION BY filter_id)
)
SELECT filter_id, (cell // 3)::INTEGER AS x_index, (cell % 3)::INTEGER AS y_index,
       count(peak_speed_kmh) AS n_runs,
       100 * n_runs / greatest(sum(n_runs) OVER (PARTITION BY filter_id), 1) AS pct_of_runs,
       n_runs / greatest(max(n_runs) OVER (PARTITION BY filter_id), 1) AS intensity,
       coalesce(avg(peak_speed_kmh::DOUBLE), 0) AS avg_peak_speed_kmh
FROM (SELECT filter_id, unnest(range(9)) AS cell FROM report_filters)
LEFT JOIN shown USING (filter_id, cell)
GROUP BY filter_id, cell
