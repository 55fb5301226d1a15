-- The archive with every updated key's rows replaced by the winning update.
-- reads: winning_updates
SELECT * FROM situation_stats ANTI JOIN winning_updates USING (player_id, season, situation)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, received_at, n_updates) FROM winning_updates
