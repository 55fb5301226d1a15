-- reads: winning_updates, ensemble_spread
SELECT player_id, games_played,
    round(
        i_f_goals * 5 + i_f_primaryassists * 3 + i_f_secondaryassists * 3
        - i_f_penalityminutes * 0.25 + faceoffswon * 0.25 - faceoffslost * 0.15 + i_f_hits * 0.5
        + shotsblockedbyplayer * 0.75, 2
    ) AS points_so_far,
    if(games_played > 0, points_so_far * 82 / games_played, NULL) AS pace, forecast
FROM winning_updates
LEFT JOIN (SELECT * FROM ensemble_spread WHERE run_season = 2025) USING (player_id)
WHERE situation = 'all' AND season = 2025
