-- reads: ensemble_spread, outcomes, player_directory
SELECT run_season, if(surprise > 0, 'above', 'below') AS direction,
    row_number() OVER (
        PARTITION BY run_season, surprise > 0 ORDER BY abs(surprise) DESC, player_id
    ) - 1 AS place,
    player_id, display_name, forecast, points, surprise
FROM (
    SELECT *, round(points - forecast, 6) AS surprise
    FROM ensemble_spread JOIN outcomes USING (run_season, player_id)
) JOIN player_directory USING (player_id)
WHERE surprise <> 0
QUALIFY place < 20
