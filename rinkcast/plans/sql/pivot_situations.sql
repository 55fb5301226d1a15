-- reads: consistent_rows
WITH listed AS (
    SELECT player_id, season, player_name, team, pos, games_played, situation,
        list_value(*COLUMNS(* EXCLUDE (
            player_id, season, player_name, team, pos, situation, games_played
        ))) AS metrics
    FROM consistent_rows
)
SELECT player_id, season, player_name, team, pos, games_played,
    list_resize(coalesce(first(metrics) FILTER (situation = 'all'), []), 147) AS metrics_all,
    list_resize(coalesce(first(metrics) FILTER (situation = '5on5'), []), 147) AS metrics_5on5,
    list_resize(coalesce(first(metrics) FILTER (situation = '5on4'), []), 147) AS metrics_5on4,
    list_resize(coalesce(first(metrics) FILTER (situation = '4on5'), []), 147) AS metrics_4on5,
    list_resize(coalesce(first(metrics) FILTER (situation = 'other'), []), 147) AS metrics_other
FROM listed
GROUP BY player_id, season, player_name, team, pos, games_played
