-- Both providers' whole rows for each pair with one fingerprint.
-- reads: season_totals, typed_box_lines
SELECT s, b
FROM season_totals AS s
JOIN typed_box_lines AS b
    ON s.season = b.season
    AND s.player_name IS NOT DISTINCT FROM b.player_name
    AND s.games_played IS NOT DISTINCT FROM b.games
    AND s.i_f_shotsongoal IS NOT DISTINCT FROM b.sog
    AND s.i_f_hits IS NOT DISTINCT FROM b.hits
