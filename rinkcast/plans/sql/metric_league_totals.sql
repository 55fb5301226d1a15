-- The full download's name keys of last season, with their totals in a league that scores metrics.
-- reads: metric_names
WITH situation_csv_lines AS (FROM situation_history_lines),
box_csv_lines AS (FROM box_history_lines),
all_fields AS MATERIALIZED ({csv_fields}),
stat_cells AS (
    SELECT names, list_transform(
        ['player_id', 'season', 'games_played', 'player_name', 'team', 'pos', 'situation'] || names,
        lambda name: nullif(line.fields[list_position(head.fields, name)], '')
    ) AS cell
    FROM all_fields AS line
    JOIN all_fields AS head USING (provider, file_name),
        (SELECT list(metric) || ['i_f_zoneentries', 'skatingdistance'] AS names FROM metric_names)
    WHERE provider = 'stats' AND head.line_no = 1 AND line.line_no > 1
        AND len(line.fields) = len(head.fields)
), totals AS (
    SELECT DISTINCT try_cast(cell[1] AS BIGINT) AS player_id, try_cast(cell[2] AS INT) AS season,
        try_cast(cell[3] AS INT) AS games_played, cell[6] AS pos,
        cell[4] || '-' || if(cell[5] = 'ARI', 'UTA', cell[5]) AS name_key,
        map(names, try_cast(cell[8:] AS DOUBLE[])) AS metric
    FROM stat_cells
    WHERE player_id IS NOT NULL AND cell[7] = 'all'
        AND len(list_filter(cell[:3], lambda text: NOT regexp_full_match(text, '[+-]?[0-9]+'))) = 0
        AND len(list_filter(
            cell[8:],
            lambda text: NOT regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        )) = 0
), box_headers AS (
    SELECT file_name, len(fields) AS n_fields,
        try_cast(regexp_extract(file_name, '([0-9]{4})\.csv$', 1) AS INTEGER) AS season,
        list_transform(
            ['Player Name', 'Team', 'Pos', 'Games', 'SOG', 'Pts', '+/-', 'PIM', 'GWG', 'Hits', 'Blk'],
            lambda name: list_position(fields, name)
        )
        || list_filter(range(1, len(fields) + 1), lambda i: fields[i] = 'G')[:3]
        || list_filter(range(1, len(fields) + 1), lambda i: fields[i] = 'A')[:3] AS positions
    FROM all_fields WHERE provider = 'box' AND line_no = 2
), box_cells AS (
    SELECT season, list_transform(positions, lambda i: fields[i]) AS cell
    FROM all_fields JOIN box_headers USING (file_name)
    WHERE provider = 'box' AND line_no > 2 AND len(fields) = n_fields AND list_count(positions) = 17
), lines AS (
    SELECT DISTINCT season, cell[3] AS pos, try_cast(cell[4:] AS INTEGER[]) AS n,
        nullif(cell[1], '') || '-' || if(cell[2] = 'ARI', 'UTA', nullif(cell[2], '')) AS name_key
    FROM box_cells
    WHERE season BETWEEN 2010 AND 2024 AND list_bool_and(
        list_transform(cell[4:], lambda text: regexp_full_match(text, ' *([+-]?[0-9]{1,9})? *'))
    )
), pairs AS (
    SELECT name_key, season, metric,
        n[4] * 1.5 - n[5] * 0.25 + n[6] + n[7] * 0.5 + n[8] * 0.75 + n[9] * 5.0 + n[10] * 4.0
        + n[11] * 6.0 + n[12] * 3.0 + n[13] * 2.0 + n[14] * 4.0
        + trunc(metric['faceoffswon']) * 0.25 - trunc(metric['faceoffslost']) * 0.15
        + trunc(metric['i_f_takeaways']) * 0.5 + trunc(metric['i_f_xgoals']) * 2 AS points
    FROM totals JOIN lines USING (name_key, season)
)
SELECT name_key, count(*) AS n_pairs, sum(points) AS total_points,
    sum(metric['i_f_zoneentries']) AS i_f_zoneentries,
    sum(metric['skatingdistance']) AS skatingdistance
FROM pairs
WHERE points IS NOT NULL
GROUP BY name_key
HAVING max(season) = 2024
