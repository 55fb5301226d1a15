-- Distinct situation rows of the finished seasons, without the variants whose rows conflict.
WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY player_id, season, player_name, team, pos, games_played, situation
    ) AS n_versions
    FROM (SELECT DISTINCT * FROM situation_stats)
    WHERE season BETWEEN 2010 AND 2024 AND situation IN ('all', '5on5', '5on4', '4on5', 'other')
)
SELECT * EXCLUDE (n_versions)
FROM counted
QUALIFY max(n_versions) OVER (
    PARTITION BY player_id, season, player_name, team, pos, games_played
) = 1
