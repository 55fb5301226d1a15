-- reads: training_sets, metric_names
WITH cells AS (
    UNPIVOT (
        SELECT r.* EXCLUDE (player_id, season, player_name, team, pos, games_played), label
        FROM consistent_rows AS r
        JOIN training_sets USING (player_id, season)
        SEMI JOIN linked_pairs
            ON (r.player_id, r.season, r.player_name, r.team, r.pos, r.games_played)
            IS NOT DISTINCT FROM
            (s.player_id, s.season, s.player_name, s.team, s.pos, s.games_played)
        WHERE lookback = 1
    ) ON COLUMNS(* EXCLUDE (situation, label)) INTO NAME metric VALUE amount
)
SELECT situation, metric, count(amount) AS n_examples,
    if(min(amount) < max(amount) AND min(label) < max(label), corr(amount, label), NULL)
        AS correlation
FROM (
    SELECT metric, unnest(['all', '5on5', '5on4', '4on5', 'other']) AS situation FROM metric_names
)
LEFT JOIN cells USING (situation, metric)
GROUP BY situation, metric
