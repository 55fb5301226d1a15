-- reads: tagged_predictions, outcomes
WITH sizes AS (
    SELECT DISTINCT run_season, replica AS max_replica,
        count(*) OVER (PARTITION BY run_season ORDER BY replica) AS n_files
    FROM prediction_file_manifest
    WHERE replica IS NOT NULL
), forecasts AS (
    SELECT run_season, max_replica, n_files, player_id,
        coalesce(sum(prediction), 0) / n_files AS forecast
    FROM sizes JOIN tagged_predictions USING (run_season)
    WHERE replica <= max_replica
    GROUP BY run_season, max_replica, n_files, player_id
)
SELECT run_season, max_replica, n_files, count(*) AS n_players, avg(abs(forecast - points)) AS mae
FROM forecasts JOIN outcomes USING (run_season, player_id)
GROUP BY run_season, max_replica, n_files
