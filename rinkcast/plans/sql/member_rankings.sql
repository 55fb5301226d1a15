-- reads: player_directory
SELECT run_season, file_path,
    row_number() OVER (
        PARTITION BY run_season, file_path ORDER BY prediction DESC NULLS LAST, player_id
    ) - 1 AS place,
    player_id, display_name, prediction
FROM member_predictions JOIN player_directory USING (player_id)
