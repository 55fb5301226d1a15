-- Every unbroken run of one to three seasons, built from joins.
-- reads: season_table
WITH figures AS (
    SELECT player_id, season, coalesce(
        COLUMNS(* EXCLUDE (player_id, season, player_name, team, pos, points))::DOUBLE, 0
    )
    FROM season_table
), lag0 AS (
    SELECT player_id, season, COLUMNS(* EXCLUDE (player_id, season)) AS "\0_lag0" FROM figures
), lag1 AS (
    SELECT player_id, season + 1 AS season, unnest([2, 3]) AS lookback,
        COLUMNS(* EXCLUDE (player_id, season)) AS "\0_lag1"
    FROM figures
), lag2 AS (
    SELECT player_id, season + 2 AS season, 3 AS lookback,
        COLUMNS(* EXCLUDE (player_id, season)) AS "\0_lag2"
    FROM figures
)
SELECT *
FROM (SELECT unnest([1, 2, 3]) AS lookback, * FROM lag0)
LEFT JOIN lag1 USING (lookback, player_id, season)
LEFT JOIN lag2 USING (lookback, player_id, season)
WHERE (lookback < 2 OR goals_lag1 IS NOT NULL) AND (lookback < 3 OR goals_lag2 IS NOT NULL)
