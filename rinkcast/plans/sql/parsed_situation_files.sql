-- reads: csv_fields, metric_names
WITH cells AS (
    SELECT line.file_name, line.line_no,
        list_transform(
            ['player_id', 'season', 'player_name', 'team', 'pos', 'situation', 'games_played']
                || names,
            lambda name: nullif(line.fields[list_position(head.fields, name)], '')
        ) AS cell
    FROM csv_fields AS line
    JOIN csv_fields AS head USING (provider, file_name),
        (SELECT list(metric ORDER BY slot) AS names FROM metric_names)
    WHERE provider = 'stats' AND head.line_no = 1 AND line.line_no > 1
        AND len(line.fields) = len(head.fields)
)
SELECT file_name, line_no, try_cast(cell[1] AS BIGINT) AS player_id,
    try_cast(cell[2] AS INTEGER) AS season, cell[3] AS player_name, cell[4] AS team,
    cell[5] AS pos, cell[6] AS situation, try_cast(cell[7] AS INTEGER) AS games_played,
    try_cast(cell[8:] AS DOUBLE[]) AS metrics
FROM cells
WHERE player_id IS NOT NULL AND season IS NOT NULL AND situation IS NOT NULL
    AND (cell[7] IS NULL OR games_played IS NOT NULL)
    AND len(list_filter(
        [cell[1], cell[2], cell[7]], lambda text: NOT regexp_full_match(text, '[+-]?[0-9]+')
    )) = 0
    AND len(list_filter(
        cell[8:],
        lambda text: NOT regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    )) = 0
