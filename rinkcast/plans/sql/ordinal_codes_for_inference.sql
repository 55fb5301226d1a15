-- reads: total_cells
WITH known AS (
    SELECT slot, list_sort(list_distinct(list(text))) AS texts,
        list_distinct(list(number)) AS numbers
    FROM total_cells WHERE season < 2024
    GROUP BY slot
), coded AS (
    SELECT total_cells.*, coalesce(
        list_position(texts, text), len([other FOR other IN numbers IF other <= number]), 0
    ) - 1 AS code
    FROM total_cells LEFT JOIN known USING (slot)
    WHERE season = 2024
)
SELECT player_id, season, player_name_code, max(code) FILTER (slot = 0) AS team_code,
    max(code) FILTER (slot = 1) AS pos_code, max(code) FILTER (slot = 2) AS games_played_code,
    list(code ORDER BY slot)[4:] AS metric_codes
FROM coded
GROUP BY row_no, player_id, season, player_name_code
