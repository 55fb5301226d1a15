-- What the store must hold after the yearly update: the tables as built all at once.
-- reads: player_directory, training_sets
SELECT player_id, display_name, n_seasons, coalesce(n_examples, 0) AS n_examples,
    CASE WHEN last_season < 2024 THEN 'kept' WHEN n_seasons = 1 THEN 'new' ELSE 'updated' END
        AS status
FROM player_directory
JOIN (SELECT player_id, count(*) AS n_seasons FROM season_table GROUP BY ALL) USING (player_id)
LEFT JOIN (SELECT player_id, count(*) AS n_examples FROM training_sets GROUP BY ALL)
    USING (player_id)
