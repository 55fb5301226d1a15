-- reads: season_table, season_table_by_name
WITH players AS (
    SELECT DISTINCT season, player_id,
        (season, player_id) IN (SELECT (season, player_id) FROM season_table) AS by_fingerprint,
        (season, player_id) IN (SELECT (season, player_id) FROM season_table_by_name) AS by_name
    FROM situation_stats
    WHERE season BETWEEN 2010 AND 2024
)
SELECT season, count(*) AS n_players,
    (SELECT count(*) FROM typed_box_lines AS b WHERE b.season = players.season) AS n_box_lines,
    count(*) FILTER (by_fingerprint) AS n_by_fingerprint,
    count(*) FILTER (by_name) AS n_by_name,
    count(*) FILTER (by_fingerprint AND by_name) AS n_both,
    n_by_fingerprint / n_players AS fingerprint_share,
    n_by_name / n_players AS name_share
FROM players
GROUP BY season
