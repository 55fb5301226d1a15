-- reads: season_table_by_name
SELECT season, name_key, count(*) AS n_rows, count(DISTINCT player_id) AS n_players,
    row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, name_key) = 1 AS most_frequent
FROM season_table_by_name
GROUP BY season, name_key
HAVING count(*) > 1
