SELECT * EXCLUDE (ingested_at)
FROM current_tracking
WHERE ball_state = 'alive' AND player_id <> 'ball'
