SELECT run_season, player_id, player_name, n_files,
    coalesce(sum(prediction), 0) / n_files AS prediction
FROM member_predictions
JOIN (
    SELECT run_season, count(DISTINCT file_path) AS n_files FROM member_predictions GROUP BY ALL
) USING (run_season)
WHERE player_name IS NOT NULL
GROUP BY run_season, player_id, player_name, n_files
