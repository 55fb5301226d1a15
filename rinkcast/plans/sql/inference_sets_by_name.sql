-- reads: name_histories
SELECT * EXCLUDE (season)
FROM name_histories AS history
WHERE season = 2024 AND (lookback = 1 OR EXISTS (
    SELECT 1 FROM season_table_by_name AS earlier
    WHERE earlier.name_key = history.name_key AND earlier.season = 2024 - lookback
))
