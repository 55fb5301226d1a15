-- The full download's players of last season, with their number of seasons and last points.
WITH situation_csv_lines AS (FROM situation_history_lines), box_csv_lines AS (FROM box_history_lines)
SELECT player_id, count(*) AS n_seasons, max(points) FILTER (season = 2024) AS last_points
FROM ({season_table_from_files})
GROUP BY player_id
HAVING max(season) = 2024
