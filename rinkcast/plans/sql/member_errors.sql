-- reads: outcomes
SELECT run_season, file_path, count(*) AS n_pairs, avg(abs(prediction - points)) AS mae,
    sqrt(avg((prediction - points) ** 2)) AS rmse, avg(prediction - points) AS bias
FROM member_predictions JOIN outcomes USING (run_season, player_id)
WHERE prediction IS NOT NULL
GROUP BY run_season, file_path
