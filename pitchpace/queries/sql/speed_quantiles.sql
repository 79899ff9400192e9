WITH grouped AS (
    SELECT 'team' AS group_kind, team_id AS group_value, speed_kmh FROM live_speeds
    UNION ALL
    SELECT 'position', coalesce(position_group, 'UNK'), speed_kmh
    FROM live_speeds
    LEFT JOIN position_groups USING (player_id)
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY group_kind, group_value ORDER BY speed_kmh) AS place,
           count(*) OVER (PARTITION BY group_kind, group_value) AS frame_count
    FROM grouped
    WHERE group_value IS NOT NULL AND speed_kmh IS NOT NULL
)
SELECT group_kind, group_value, per_mille, frame_count, speed_kmh
FROM (SELECT *, unnest([500, 900, 990, 999]) AS per_mille FROM placed)
WHERE place = (per_mille * frame_count + 999) // 1000
