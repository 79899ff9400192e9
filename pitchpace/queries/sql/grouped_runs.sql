-- The gold runs with their player's position group.
SELECT r.*, coalesce(position_group, 'UNK') AS position_group
FROM gold_runs r
LEFT JOIN position_groups USING (player_id)
