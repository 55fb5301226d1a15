-- reads: score_saved_models
SELECT *, row_number() OVER (ORDER BY round(prediction, 6) DESC, player_id) - 1 AS place
FROM (
    SELECT player_id, display_name, count(*)::INTEGER AS n_members,
        sum(prediction) / (SELECT count(*) FROM accepted_models) AS prediction
    FROM score_saved_models
    GROUP BY player_id, display_name
)
