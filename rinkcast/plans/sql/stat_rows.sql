-- The statistics with their metrics as one list.
SELECT player_id, season, player_name, team, pos, situation, games_played,
    list_value(*COLUMNS(* EXCLUDE (
        player_id, season, player_name, team, pos, situation, games_played
    ))) AS metrics
FROM situation_stats
