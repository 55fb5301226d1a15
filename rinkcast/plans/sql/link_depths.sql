-- Each provider's rows, with how many fingerprint parts in a row the other side can match.
-- reads: season_totals, typed_box_lines
WITH sides AS (
    SELECT 'stats' AS side, season, player_name, games_played AS games, i_f_shotsongoal AS sog,
        i_f_hits AS hits, player_id
    FROM season_totals
    UNION ALL BY NAME
    SELECT 'box' AS side, season, player_name, games, sog, hits, file_name, line_no
    FROM typed_box_lines
)
SELECT *, (
    SELECT coalesce(max(CASE
        WHEN other.games IS DISTINCT FROM own.games THEN 1
        WHEN other.sog IS DISTINCT FROM own.sog THEN 2
        WHEN other.hits IS DISTINCT FROM own.hits THEN 3
        ELSE 4 END), 0)
    FROM sides AS other
    WHERE other.side <> own.side AND other.season = own.season
        AND other.player_name IS NOT DISTINCT FROM own.player_name
) AS depth
FROM sides AS own
