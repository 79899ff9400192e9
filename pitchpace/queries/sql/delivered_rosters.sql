-- The roster rows of the games that load.
SELECT r.* FROM read_rosters r JOIN game_verdicts USING (game_id) WHERE status = 'loaded'
