-- reads: player_directory
WITH recent AS (
    SELECT *, max(games_played) OVER (PARTITION BY season) - games_played AS missed,
        if(games_played > 0 AND points IS NOT NULL, [1.0, 0.6, 0.3][2025 - season], NULL)::DOUBLE
            AS weight
    FROM season_table
    WHERE season >= 2022
), records AS (
    SELECT player_id, first(pos ORDER BY season DESC) AS pos, sum(games_played) AS played,
        sum(missed) AS missed, coalesce(sum(weight * games_played), 0) AS games,
        coalesce(sum(weight * points), 0) AS earned, max(season) < 2024 AS missed_last_season,
        least(coalesce(sum(games_played) FILTER (weight IS NOT NULL), 0) / 15, 1) AS trust,
        sum(weight * points) / sum(weight) AS unadjusted
    FROM recent
    GROUP BY player_id
    HAVING max(season) >= 2023
), compared AS (
    SELECT *, coalesce(sum(earned) OVER alike / nullif(sum(games) OVER alike, 0), 0) AS usual_rate
    FROM records
    WINDOW alike AS (PARTITION BY pos)
)
SELECT player_id, display_name, played::BIGINT AS games_played, missed::BIGINT AS games_missed,
    missed_last_season,
    trust * coalesce(earned / nullif(games, 0), 0) + (1 - trust) * usual_rate AS points_per_game,
    unadjusted,
    points_per_game * 82 AS prediction,
    row_number() OVER (ORDER BY round(prediction, 6) DESC, player_id) - 1 AS place
FROM compared JOIN player_directory USING (player_id)
