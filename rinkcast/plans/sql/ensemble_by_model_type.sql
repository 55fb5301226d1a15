-- reads: tagged_predictions
SELECT run_season, lookback, family, player_id, total, total / n_files AS prediction,
    row_number() OVER (
        PARTITION BY run_season, lookback, family ORDER BY round(total, 6) DESC, player_id
    ) - 1 AS place
FROM (
    SELECT run_season, lookback, family, player_id, coalesce(sum(prediction), 0) AS total
    FROM tagged_predictions GROUP BY ALL
) JOIN (
    SELECT run_season, lookback, family, count(*) AS n_files
    FROM prediction_file_manifest GROUP BY ALL
) USING (run_season, lookback, family)
