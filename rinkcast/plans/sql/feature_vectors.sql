-- reads: training_sets, season_features
SELECT example.player_id, example.season, count(*)::INTEGER AS n_features,
    list(amount ORDER BY name || '_lag' || (example.season - known.season)) AS features, label
FROM training_sets AS example
JOIN season_features AS known
    ON known.player_id = example.player_id AND example.season - known.season BETWEEN 0 AND 2
WHERE lookback = 3
GROUP BY example.player_id, example.season, label
