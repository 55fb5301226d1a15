-- reads: ensemble_spread, outcomes
WITH ranked AS (
    SELECT run_season,
        rank() OVER (PARTITION BY run_season ORDER BY round(forecast, 6) DESC)
            + (count(*) OVER (PARTITION BY run_season, round(forecast, 6)) - 1) / 2 AS predicted,
        rank() OVER (PARTITION BY run_season ORDER BY points DESC)
            + (count(*) OVER (PARTITION BY run_season, points) - 1) / 2 AS actual
    FROM ensemble_spread JOIN outcomes USING (run_season, player_id)
)
SELECT run_season, count(*) AS n_players,
    nullif(round(corr(predicted, actual), 9), 'NaN'::DOUBLE) AS rank_correlation,
    avg(abs(predicted - actual)) AS mean_rank_error,
    count(*) FILTER (predicted <= 80 AND actual <= 80) AS top_80_hits
FROM ranked
GROUP BY run_season
