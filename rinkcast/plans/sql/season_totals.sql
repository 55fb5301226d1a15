-- One row per pivoted row, with the metrics of situation 'all' under their own names.
-- reads: consistent_rows
SELECT player_id, season, player_name, team, pos, games_played,
    max(COLUMNS(* EXCLUDE (player_id, season, player_name, team, pos, situation, games_played)))
        FILTER (situation = 'all')
FROM consistent_rows
GROUP BY player_id, season, player_name, team, pos, games_played
