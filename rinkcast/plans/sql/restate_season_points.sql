-- The whole season table, built from the archive as it is and as corrected.
-- reads: corrected_stats
WITH before AS (
    {season_table}
), after AS (
    WITH situation_stats AS (SELECT * EXCLUDE (update_id) FROM corrected_stats)
    SELECT * FROM ({season_table})
)
SELECT player_id, season,
    CASE WHEN before.season IS NULL THEN 'added' WHEN after.season IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    before.points AS old_points, after.points AS new_points
FROM before FULL JOIN after USING (player_id, season)
WHERE change <> 'changed' OR old_points IS DISTINCT FROM new_points
