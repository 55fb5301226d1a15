-- The season table with one row per scoring category.
-- reads: season_table
SELECT player_id, season, category, amount
FROM (
    SELECT player_id, season,
        COLUMNS(* EXCLUDE (player_id, season, player_name, team, pos, games_played, points))::DOUBLE
    FROM season_table
) UNPIVOT INCLUDE NULLS (amount FOR category IN (COLUMNS(* EXCLUDE (player_id, season))))
