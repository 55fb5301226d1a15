-- reads: typed_box_lines
SELECT DISTINCT player_id, file_name, line_no, b.season, b.player_name, assists, plus_minus
FROM situation_stats AS s
JOIN typed_box_lines AS b
    ON s.season = b.season
    AND s.player_name IS NOT DISTINCT FROM b.player_name
    AND games_played IS NOT DISTINCT FROM games
    AND i_f_shotsongoal IS NOT DISTINCT FROM sog
    AND i_f_hits IS NOT DISTINCT FROM hits
WHERE situation = 'all'
