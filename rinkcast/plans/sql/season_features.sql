-- Every feature of every season table row, one per row, with 0 for null.
-- reads: one_hot_flags, pivot_situations, metric_names
WITH arrays AS (
    UNPIVOT (
        SELECT p.* FROM pivot_situations AS p
        SEMI JOIN season_table USING (player_id, season)
        SEMI JOIN linked_pairs
            ON (p.player_id, p.season, p.player_name, p.team, p.pos, p.games_played)
            IS NOT DISTINCT FROM
            (s.player_id, s.season, s.player_name, s.team, s.pos, s.games_played)
    ) ON COLUMNS('metrics_') INTO NAME source VALUE metrics
), flag_names AS (
    SELECT DISTINCT unnest([team_flag, pos_flag]) AS flag FROM one_hot_flags
)
SELECT player_id, season, source[9:] || '_' || metric AS name, coalesce(amount, 0) AS amount
FROM (
    SELECT player_id, season, source, unnest(metrics) AS amount, unnest(range(1, 148)) AS slot
    FROM arrays
) JOIN metric_names USING (slot)
UNION ALL
SELECT player_id, season, name, coalesce(amount, 0)
FROM season_table UNPIVOT INCLUDE NULLS (amount FOR name IN (
    games_played, assists, plus_minus, pp_goals, pp_assists, sh_goals, sh_assists
))
UNION ALL
SELECT player_id, season, flag, if(flag IN (team_flag, pos_flag), 1, 0)
FROM one_hot_flags, flag_names
WHERE flag IS NOT NULL
