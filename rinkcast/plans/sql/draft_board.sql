-- reads: ensemble_spread, season_table
SELECT player_id, player_name || '-' || team AS entry, pos, forecast,
    row_number() OVER (ORDER BY round(forecast, 6) DESC, player_id) AS list_rank,
    row_number() OVER (PARTITION BY pos ORDER BY round(forecast, 6) DESC, player_id) AS pos_rank
FROM ensemble_spread JOIN season_table USING (player_id)
WHERE run_season = 2025 AND season = 2024 AND entry IS NOT NULL
