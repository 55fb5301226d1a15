-- reads: season_table
SELECT player_id, season, team, pos, points,
    rank() OVER (PARTITION BY season ORDER BY points DESC) AS season_rank,
    rank() OVER (PARTITION BY season, pos ORDER BY points DESC) AS pos_rank,
    rank() OVER (PARTITION BY team ORDER BY points DESC) AS team_rank,
    row_number() OVER (ORDER BY points DESC, player_id, season) - 1 AS place
FROM season_table
WHERE points IS NOT NULL
