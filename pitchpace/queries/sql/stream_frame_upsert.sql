SELECT * FROM current_tracking
