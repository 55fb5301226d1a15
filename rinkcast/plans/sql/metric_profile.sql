SELECT season, situation, metric, count(*) AS n_rows, count(*) - count(amount) AS n_null,
    count(*) FILTER (amount = 0) AS n_zero, min(amount) AS lowest, max(amount) AS highest,
    avg(amount) AS mean
FROM situation_stats UNPIVOT INCLUDE NULLS (amount FOR metric IN (
    COLUMNS(* EXCLUDE (player_id, season, player_name, team, pos, situation, games_played))
))
GROUP BY season, situation, metric
