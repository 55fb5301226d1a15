-- reads: typed_box_lines
WITH totals AS (
    SELECT DISTINCT * REPLACE (if(team = 'ARI', 'UTA', team) AS team)
    FROM situation_stats WHERE situation = 'all'
), lines AS (
    SELECT DISTINCT * EXCLUDE (file_name, line_no) REPLACE (if(team = 'ARI', 'UTA', team) AS team)
    FROM typed_box_lines
), pairs AS (
    SELECT b.player_name || '-' || b.team AS name_key, b.season, player_id, games, goals, assists,
        plus_minus, pim, pp_goals, pp_assists, sh_goals, sh_assists,
        trunc(faceoffswon)::BIGINT AS faceoffs_won, trunc(faceoffslost)::BIGINT AS faceoffs_lost,
        hits, blocked_shots
    FROM totals AS s
    JOIN lines AS b
        ON s.season = b.season AND s.player_name || '-' || s.team = b.player_name || '-' || b.team
)
SELECT *, (
        goals * 5.0 + assists * 3.0 + plus_minus * 1.5 - pim * 0.25 + pp_goals * 4.0
        + pp_assists * 2.0 + sh_goals * 6.0 + sh_assists * 4.0 + faceoffs_won * 0.25
        - faceoffs_lost * 0.15 + hits * 0.5 + blocked_shots * 0.75
    )::DOUBLE AS points
FROM pairs
WHERE points IS NOT NULL
