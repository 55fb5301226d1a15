-- reads: corrected_stats
SELECT player_id, season, situation, player_name, team, pos, games_played, icetime, i_f_goals,
    i_f_hits, faceoffswon, shotsblockedbyplayer, update_id
FROM corrected_stats
