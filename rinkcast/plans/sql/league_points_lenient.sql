-- reads: category_values
WITH applied AS (
    SELECT league_id, player_id, season, count(*) AS n_rules, count(amount) AS n_values,
        round(sum(weight * trunc(amount)), 6) AS total
    FROM scoring_rules JOIN category_values USING (category)
    WHERE weight <> 0
    GROUP BY league_id, player_id, season
)
SELECT league_id, player_id, season, coalesce(n_rules, 0) AS n_rules, coalesce(total, 0) AS points
FROM (SELECT DISTINCT league_id, player_id, season FROM scoring_rules, season_table)
LEFT JOIN applied USING (league_id, player_id, season)
WHERE applied.n_rules IS NOT DISTINCT FROM n_values
