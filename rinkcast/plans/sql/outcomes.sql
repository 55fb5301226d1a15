-- The points that a run's forecasts are measured against.
-- reads: season_table
SELECT player_id, season AS run_season, points FROM season_table WHERE points IS NOT NULL
