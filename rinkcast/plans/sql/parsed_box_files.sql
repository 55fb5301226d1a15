-- reads: csv_fields
WITH headers AS (
    SELECT file_name, len(fields) AS n_fields,
        try_cast(regexp_extract(file_name, '([0-9]{4})\.csv$', 1) AS INTEGER) AS season,
        list_filter(range(1, len(fields) + 1), lambda i: fields[i] = 'G') AS g,
        list_filter(range(1, len(fields) + 1), lambda i: fields[i] = 'A') AS a,
        list_transform(
            ['Player Name', 'Games', 'SOG', 'Hits', '+/-'], lambda name: list_position(fields, name)
        ) || [a[1], g[2], a[2], g[3], a[3]] AS positions
    FROM csv_fields WHERE provider = 'box' AND line_no = 2
), cells AS (
    SELECT file_name, line_no, season, list_transform(positions, lambda i: fields[i]) AS cell,
        try_cast(cell AS INTEGER[]) AS number
    FROM csv_fields JOIN headers USING (file_name)
    WHERE provider = 'box' AND line_no > 2 AND len(fields) = n_fields AND season IS NOT NULL
        AND list_count(positions) = 10
)
SELECT file_name, line_no, season, nullif(cell[1], '') AS player_name, number[2] AS games,
    number[3] AS sog, number[4] AS hits, number[6] AS assists, number[5] AS plus_minus,
    number[7] AS pp_goals, number[8] AS pp_assists, number[9] AS sh_goals, number[10] AS sh_assists
FROM cells
WHERE list_bool_and(
    list_transform(cell[2:], lambda text: regexp_full_match(text, ' *([+-]?[0-9]{1,9})? *'))
)
