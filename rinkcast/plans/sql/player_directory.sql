-- reads: season_table
SELECT player_id, season AS last_season,
    concat_ws(
        '_', coalesce(player_name, 'nan'), coalesce(team, 'nan'), season, coalesce(pos, 'nan')
    ) AS display_name
FROM season_table
QUALIFY season = max(season) OVER (PARTITION BY player_id)
