-- reads: linked_pairs, team_aliases
WITH pairs AS (
    SELECT DISTINCT s.player_id, s.season, s.player_name, s.team, s.pos, s.games_played,
        s.i_f_goals AS goals, b.assists, b.plus_minus, s.i_f_penalityminutes AS pim, b.pp_goals,
        b.pp_assists, b.sh_goals, b.sh_assists, s.faceoffswon AS faceoffs_won,
        s.faceoffslost AS faceoffs_lost, s.i_f_hits AS hits, s.shotsblockedbyplayer AS blocked_shots
    FROM linked_pairs
)
SELECT pairs.* REPLACE (coalesce(today, team) AS team),
    round(
        goals * 5 + assists * 3e0 + plus_minus * 1.5 - pim * 0.25 + pp_goals * 4e0
        + pp_assists * 2e0 + sh_goals * 6e0 + sh_assists * 4e0 + faceoffs_won * 0.25
        - faceoffs_lost * 0.15 + hits * 0.5 + blocked_shots * 0.75, 2
    ) AS points
FROM pairs LEFT JOIN team_aliases ON team = former
QUALIFY count(*) OVER (PARTITION BY player_id, season) = 1
