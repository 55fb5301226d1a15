-- reads: player_histories
SELECT history.*, coalesce(points, 0) AS label
FROM player_histories AS history
JOIN season_table AS later
    ON later.player_id = history.player_id AND later.season = history.season + 1
