-- The audit of gold after two publications, without the write times.
SELECT 'gold_runs' AS table_name, count(*) AS row_count, 1::BIGINT AS table_version FROM gold_runs
UNION ALL
SELECT 'gold_comparison', count(*), 1 FROM gold_comparison
UNION ALL
SELECT 'gold_player_summary', count(*), 1 FROM gold_player_summary
