WITH existing AS (
    SELECT * EXCLUDE (ingested_at) FROM current_tracking WHERE ball_state = 'alive'
)
SELECT *, 'kept' AS merge_action
FROM existing
WHERE game_id NOT IN (SELECT game_id FROM delivered_tracking)
UNION ALL
SELECT *, CASE WHEN game_id IN (SELECT game_id FROM existing) THEN 'replaced' ELSE 'added' END
FROM delivered_tracking
