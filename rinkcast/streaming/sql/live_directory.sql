-- reads: player_directory, winning_updates
WITH latest AS (
    SELECT player_id, season AS last_season,
        concat_ws(
            '_', coalesce(player_name, 'nan'), coalesce(today, team, 'nan'), season,
            coalesce(pos, 'nan')
        ) AS display_name,
        update_id
    FROM winning_updates LEFT JOIN team_aliases ON team = former
    WHERE situation = 'all' AND season > 2024
    QUALIFY season = max(season) OVER (PARTITION BY player_id)
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM player_directory ANTI JOIN latest USING (player_id)
