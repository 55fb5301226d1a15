SELECT run_season, player_id, count(prediction) AS n_values,
    coalesce(sum(prediction), 0) / n_files AS forecast, avg(prediction) AS available_mean,
    min(prediction) AS lowest, median(prediction) AS median, max(prediction) AS highest,
    stddev_samp(prediction) AS spread
FROM member_predictions
JOIN (
    SELECT run_season, count(DISTINCT file_path) AS n_files FROM member_predictions GROUP BY ALL
) USING (run_season)
GROUP BY run_season, player_id, n_files
