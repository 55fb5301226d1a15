-- reads: link_depths
SELECT side, season, player_name, player_id, file_name, line_no,
    ['name', 'games', 'shots', 'hits'][depth + 1] AS reason
FROM link_depths
WHERE depth < 4
