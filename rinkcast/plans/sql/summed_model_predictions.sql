-- reads: score_saved_models
SELECT *, row_number() OVER (
    PARTITION BY lookback ORDER BY round(prediction, 6) DESC, player_id
) - 1 AS place
FROM (
    SELECT lookback, player_id, display_name, count(*)::INTEGER AS n_models,
        sum(prediction) AS prediction
    FROM score_saved_models
    GROUP BY lookback, player_id, display_name
)
