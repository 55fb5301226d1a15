WITH cells AS (
    SELECT file_name, line_no, unnest(range(1, 18))::INTEGER AS column_no,
        unnest([
            'player_name', 'team', 'pos', 'games', 'goals', 'assists', 'pts', 'plus_minus', 'pim',
            'sog', 'gwg', 'pp_goals', 'pp_assists', 'sh_goals', 'sh_assists', 'hits',
            'blocked_shots'
        ]) AS column_name,
        unnest(list_value(*COLUMNS(* EXCLUDE (file_name, line_no)))) AS cell
    FROM box_scores
    WHERE line_no > 2
)
SELECT *, CASE
    WHEN coalesce(trim(cell, ' '), '') = '' THEN 'missing'
    WHEN column_no > 3 AND NOT regexp_full_match(cell, ' *[+-]?[0-9]{1,9} *') THEN 'not_integer'
    END AS problem
FROM cells
WHERE problem IS NOT NULL
