-- Every combination of rows of one name key over one to three consecutive seasons.
-- reads: season_table_by_name
WITH figures AS (
    SELECT name_key, season, COLUMNS('^(games|goals|assists|faceoffs_won)$')::BIGINT
    FROM season_table_by_name
), one AS (
    SELECT name_key, season, COLUMNS(* EXCLUDE (name_key, season)) AS "\0_lag0" FROM figures
), two AS (
    SELECT * FROM one JOIN (
        SELECT name_key, season + 1 AS season, COLUMNS(* EXCLUDE (name_key, season)) AS "\0_lag1"
        FROM figures
    ) USING (name_key, season)
), three AS (
    SELECT * FROM two JOIN (
        SELECT name_key, season + 2 AS season, COLUMNS(* EXCLUDE (name_key, season)) AS "\0_lag2"
        FROM figures
    ) USING (name_key, season)
)
SELECT 1 AS lookback, * FROM one
UNION ALL BY NAME SELECT 2 AS lookback, * FROM two
UNION ALL BY NAME SELECT 3 AS lookback, * FROM three
