-- reads: season_table
SELECT player_id,
    row_number() OVER (PARTITION BY player_id ORDER BY min(season))::INTEGER AS stint_no,
    team, min(season) AS first_season, max(season) AS last_season,
    round(sum(points), 2) AS total_points
FROM (
    SELECT *, season - row_number() OVER (PARTITION BY player_id, team ORDER BY season) AS run
    FROM season_table
)
GROUP BY player_id, team, run
