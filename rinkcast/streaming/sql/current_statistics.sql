-- reads: winning_updates
SELECT player_id, season, situation, update_id, issued_at, team, games_played, icetime, i_f_goals,
    i_f_hits, shotsblockedbyplayer, n_updates
FROM winning_updates
