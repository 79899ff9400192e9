WITH estimates AS (
    SELECT k, avg(speed_kmh::DOUBLE) AS estimate
    FROM (SELECT *, unnest([5, 10, 25]) AS k FROM ranked_speeds)
    WHERE n >= k AND place > n - k
    GROUP BY k, player_id
)
SELECT k, count(estimate) AS n_players, avg(estimate) AS avg_kmh,
       quantile_disc(estimate, 0.5) AS median_kmh, min(estimate) AS min_kmh,
       max(estimate) AS max_kmh
FROM (VALUES (5), (10), (25)) variants (k)
LEFT JOIN estimates USING (k)
GROUP BY k
