-- reads: tagged_predictions
SELECT *, total / 18 AS prediction,
    row_number() OVER (PARTITION BY run_season ORDER BY round(total, 6) DESC, player_name) - 1
        AS place
FROM (
    SELECT run_season, player_name, coalesce(sum(prediction), 0) AS total
    FROM tagged_predictions
    WHERE player_name IS NOT NULL
    GROUP BY run_season, player_name
)
