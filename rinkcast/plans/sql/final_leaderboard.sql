WITH run AS (SELECT * FROM member_predictions WHERE run_season = 2025)
SELECT *,
    row_number() OVER (ORDER BY round(prediction, 6) DESC, player_id, player_name) - 1 AS place
FROM (
    SELECT player_id, player_name,
        coalesce(sum(prediction), 0) / (SELECT count(DISTINCT file_path) FROM run) AS prediction
    FROM run
    WHERE player_name IS NOT NULL
    GROUP BY player_id, player_name
)
