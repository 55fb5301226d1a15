-- reads: name_histories
SELECT history.*, points AS label
FROM name_histories AS history
JOIN season_table_by_name AS later
    ON later.name_key = history.name_key AND later.season = history.season + 1
