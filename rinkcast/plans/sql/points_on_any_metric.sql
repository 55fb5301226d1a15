-- reads: season_table, consistent_rows
WITH behind AS (
    SELECT player_id, season,
        max(i_f_shotsongoal) FILTER (situation = 'all') * 0.4 AS shots,
        max(i_f_takeaways) FILTER (situation = 'all') * 0.5 AS takeaways,
        max(i_f_giveaways) FILTER (situation = 'all') * -0.5 AS giveaways,
        max(i_f_xgoals) FILTER (situation = '5on5') * 2 AS expected_goals,
        max(icetime) FILTER (situation = '5on4') * 0.01 AS power_play,
        max(shotsblockedbyplayer) FILTER (situation = '4on5') * 0.25 AS penalty_kill,
        max(i_f_goals) FILTER (situation = 'other') AS other_goals
    FROM consistent_rows AS r
    SEMI JOIN linked_pairs
        ON (r.player_id, r.season, r.player_name, r.team, r.pos, r.games_played)
        IS NOT DISTINCT FROM
        (s.player_id, s.season, s.player_name, s.team, s.pos, s.games_played)
    GROUP BY ALL
)
SELECT player_id, season,
    round((
        goals * 5 + assists * 3e0 + plus_minus * 1.5 - pim * 0.25 + pp_goals * 4e0
        + pp_assists * 2e0 + sh_goals * 6e0 + sh_assists * 4e0 + faceoffs_won * 0.25
        - faceoffs_lost * 0.15 + hits * 0.5 + blocked_shots * 0.75 + shots + takeaways + giveaways
        + expected_goals + power_play + penalty_kill + other_goals
    )::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS points,
    19 - list_count([
        goals, assists, plus_minus, pim, pp_goals, pp_assists, sh_goals, sh_assists, faceoffs_won,
        faceoffs_lost, hits, blocked_shots, shots, takeaways, giveaways, expected_goals,
        power_play, penalty_kill, other_goals
    ])::INTEGER AS n_missing,
    season_table.points AS usual_points
FROM season_table JOIN behind USING (player_id, season)
