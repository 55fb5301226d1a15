-- reads: player_directory
WITH members AS (
    SELECT player_id, avg(coalesce(points, 0)) AS predicted
    FROM season_table JOIN (VALUES (1), (2), (3)) AS lookbacks(lookback) ON season > 2024 - lookback
    GROUP BY player_id, lookback
    HAVING count(*) = lookback
)
SELECT player_id, display_name, count(*)::INTEGER AS n_members, sum(predicted) / 3 AS prediction,
    avg(predicted) AS available_mean,
    row_number() OVER (ORDER BY round(prediction, 6) DESC, player_id) - 1 AS place
FROM members JOIN player_directory USING (player_id)
GROUP BY player_id, display_name
