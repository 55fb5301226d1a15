-- reads: league_points, player_directory
SELECT league_id, season,
    row_number() OVER (PARTITION BY league_id, season ORDER BY points DESC, player_id) - 1 AS place,
    player_id, display_name, points
FROM league_points JOIN player_directory USING (player_id)
WHERE points IS NOT NULL
QUALIFY place < 5
