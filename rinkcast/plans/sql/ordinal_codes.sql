-- reads: total_cells
WITH coded AS (
    SELECT *, if(
        text IS NULL AND number IS NULL, -1,
        dense_rank() OVER (PARTITION BY slot ORDER BY text NULLS LAST, number NULLS LAST) - 1
    ) AS code
    FROM total_cells
)
SELECT player_id, season, player_name_code, max(code) FILTER (slot = 0) AS team_code,
    max(code) FILTER (slot = 1) AS pos_code, max(code) FILTER (slot = 2) AS games_played_code,
    list(code ORDER BY slot)[4:] AS metric_codes
FROM coded
GROUP BY row_no, player_id, season, player_name_code
