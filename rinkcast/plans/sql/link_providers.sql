-- reads: linked_pairs
SELECT s.player_id, s.season, s.player_name, s.games_played, s.team AS stats_team,
    b.team AS box_team, b.file_name, b.line_no, b.sog, b.hits, b.assists, b.plus_minus,
    b.pp_goals, b.pp_assists, b.sh_goals, b.sh_assists
FROM linked_pairs
