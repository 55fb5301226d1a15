-- reads: player_histories
SELECT * EXCLUDE (season) FROM player_histories WHERE season = 2024
