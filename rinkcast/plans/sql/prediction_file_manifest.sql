SELECT run_season, file_path, try_cast(tag.lookback AS INTEGER) AS lookback,
    nullif(tag.family, '') AS family, try_cast(tag.replica AS INTEGER) AS replica,
    count(*) AS n_rows, count(DISTINCT player_id) AS n_players,
    count(*) - count(prediction) AS n_null, max(written_at) AS written_at
FROM (
    SELECT *, regexp_extract(
        file_path,
        '^predictions/([123])_year/(neural_nets|random_forests)/prediction_([0-9]{1,9})\.parquet$',
        ['lookback', 'family', 'replica']
    ) AS tag
    FROM member_predictions
)
GROUP BY run_season, file_path, tag
