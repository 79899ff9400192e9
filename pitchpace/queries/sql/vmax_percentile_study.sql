WITH estimates AS (
    SELECT per_mille, speed_kmh::DOUBLE AS estimate
    FROM (SELECT *, unnest([995, 999, 1000]) AS per_mille FROM ranked_speeds)
    WHERE n >= 250 AND place = (per_mille * n + 999) // 1000
)
SELECT per_mille, count(estimate) AS n_players, avg(estimate) AS avg_vmax_kmh,
       quantile_disc(estimate, 0.5) AS median_vmax_kmh,
       count(*) FILTER (estimate < 20) AS players_below_20,
       count(*) FILTER (estimate = 45) AS players_at_cap
FROM (VALUES (995), (999), (1000)) variants (per_mille)
LEFT JOIN estimates USING (per_mille)
GROUP BY per_mille
