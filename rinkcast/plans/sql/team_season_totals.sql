-- reads: season_table
SELECT team, season, count(*) AS n_players, count(points) AS n_scored,
    round(sum(points), 2) AS total_points, median(points) AS median_points,
    first(player_id ORDER BY points DESC, player_id) FILTER (points IS NOT NULL) AS best_player_id
FROM season_table
GROUP BY team, season
