WITH cells AS (
    SELECT player_id, season, situation IN ('all', '5on5', '5on4', '4on5', 'other') AS known,
        count(*) AS n, count(DISTINCT situation_stats) AS n_distinct
    FROM situation_stats
    GROUP BY player_id, season, situation
), variants AS (
    SELECT player_id, season, count(*) AS n_variants
    FROM (
        SELECT DISTINCT player_id, season, player_name, team, pos, games_played FROM situation_stats
    )
    GROUP BY player_id, season
)
SELECT player_id, season, sum(n)::BIGINT AS n_rows, sum(n - n_distinct)::BIGINT AS n_repeats,
    count(*) FILTER (known AND n_distinct > 1) AS n_conflicts,
    5 - count(*) FILTER (known) AS n_missing,
    coalesce(sum(n) FILTER (NOT known), 0)::BIGINT AS n_unknown, n_variants
FROM cells JOIN variants USING (player_id, season)
GROUP BY player_id, season, n_variants
HAVING n_repeats + n_conflicts + n_missing + n_unknown > 0 OR n_variants > 1
