-- reads: training_sets
WITH classed AS (
    SELECT lookback, season, points, CASE
        WHEN label IS NOT NULL THEN 'example'
        WHEN history.goals_lag0 IS NOT NULL THEN 'unlabelled'
        ELSE 'short' END AS class
    FROM (SELECT unnest([1, 2, 3]) AS lookback, * FROM season_table WHERE season < 2024)
    LEFT JOIN player_histories AS history USING (lookback, player_id, season)
    LEFT JOIN training_sets USING (lookback, player_id, season)
)
SELECT lookback, season, count(*) FILTER (class = 'short') AS n_short,
    count(*) FILTER (class = 'unlabelled') AS n_unlabelled,
    count(*) FILTER (class = 'example') AS n_examples,
    avg(points) FILTER (class = 'example') AS kept_mean_points,
    avg(points) FILTER (class <> 'example') AS lost_mean_points
FROM classed
GROUP BY lookback, season
