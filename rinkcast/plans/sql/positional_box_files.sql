-- reads: csv_fields
WITH lines AS (
    SELECT file_name, line.line_no, line.fields, try_cast(line.fields AS INTEGER[]) AS number,
        try_cast(regexp_extract(file_name, '([0-9]{4})\.csv$', 1) AS INTEGER) AS season
    FROM csv_fields AS line JOIN csv_fields AS head USING (provider, file_name)
    WHERE provider = 'box' AND head.line_no = 2 AND line.line_no > 2 AND len(line.fields) = 17
        AND list_select(head.fields, [1, 4, 5, 6, 8, 10, 12, 13, 14, 15, 16])
            = ['Player Name', 'Games', 'G', 'A', '+/-', 'SOG', 'G', 'A', 'G', 'A', 'Hits']
)
SELECT file_name, line_no, season, nullif(fields[1], '') AS player_name,
    nullif(fields[2], '') AS team, nullif(fields[3], '') AS pos, number[4] AS games,
    number[5] AS goals, number[6] AS assists, number[7] AS pts, number[8] AS plus_minus,
    number[9] AS pim, number[10] AS sog, number[11] AS gwg, number[12] AS pp_goals,
    number[13] AS pp_assists, number[14] AS sh_goals, number[15] AS sh_assists, number[16] AS hits,
    number[17] AS blocked_shots
FROM lines
WHERE season IS NOT NULL AND list_bool_and(
    list_transform(fields[4:], lambda text: regexp_full_match(text, ' *([+-]?[0-9]{1,9})? *'))
)
