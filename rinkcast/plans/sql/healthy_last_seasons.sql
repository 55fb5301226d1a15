-- The players whom the injury-adjusted forecast ranks, with their restated last season.
-- reads: season_table, player_directory
WITH reports AS (
    SELECT player_id, season, sum(games_missed) AS games
    FROM (SELECT DISTINCT * FROM injuries WHERE games_missed > 0)
    GROUP BY ALL
), seasons AS (
    SELECT player_id, season AS last_season, points, games_played,
        if(games > 0 AND games_played > 0,
            least(games, max(games_played) OVER (PARTITION BY season) - games_played), 0
        )::BIGINT AS games_lost
    FROM season_table LEFT JOIN reports USING (player_id, season)
)
SELECT player_id, display_name, last_season, games_lost,
    if(games_lost > 0, points * (games_played + games_lost) / games_played, points) AS healthy_points
FROM player_directory JOIN seasons USING (player_id, last_season)
WHERE last_season = 2024
    OR last_season = 2023 AND player_id IN (SELECT player_id FROM reports WHERE season = 2024)
