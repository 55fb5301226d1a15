-- reads: season_table
SELECT player_id, season, season_length, season_length - games_played AS games_missed,
    if(season_length > 0, goals * 82 / season_length, NULL) AS scaled_goals,
    if(season_length > 0, assists * 82e0 / season_length, NULL) AS scaled_assists,
    if(season_length > 0, points * 82 / season_length, NULL) AS scaled_points,
    if(games_played > 0, points * 82 / games_played, NULL) AS points_per_82
FROM (SELECT *, max(games_played) OVER (PARTITION BY season) AS season_length FROM season_table)
