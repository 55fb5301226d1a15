-- reads: player_directory
SELECT player_id, display_name, points
FROM season_table JOIN player_directory USING (player_id)
WHERE season = 2024 AND points IS NOT NULL
ORDER BY points DESC, player_id
LIMIT 5
