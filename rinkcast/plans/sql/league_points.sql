-- reads: category_values
SELECT league_id, player_id, season,
    if(count(amount) = count(*), round(sum(weight * amount), 6), NULL) AS points
FROM scoring_rules JOIN category_values USING (category)
WHERE league_id NOT IN (
    SELECT league_id FROM scoring_rules
    WHERE weight IS NULL OR category NOT IN (SELECT category FROM category_values)
)
GROUP BY league_id, player_id, season
