-- reads: season_table
WITH vocabulary AS (
    SELECT coalesce(list(DISTINCT name ORDER BY name), []) AS names
    FROM (
        SELECT unnest(['team_' || team, 'pos_' || pos]) AS name
        FROM season_table WHERE season < 2024
    )
    WHERE name IS NOT NULL
)
SELECT player_id, season,
    if(list_contains(names, 'team_' || team), 'team_' || team, NULL) AS team_flag,
    if(list_contains(names, 'pos_' || pos), 'pos_' || pos, NULL) AS pos_flag,
    [if(name = 'team_' || team OR name = 'pos_' || pos, 1, 0) FOR name IN names] AS flags
FROM season_table, vocabulary
