-- Each cell to be coded of the finished seasons' totals: team, position, games, then the metrics.
-- reads: stat_rows
WITH totals AS (
    SELECT row_number() OVER () AS row_no, * FROM stat_rows
    WHERE situation = 'all' AND season BETWEEN 2010 AND 2024
)
SELECT row_no, player_id, season, if(player_name IS NULL, NULL, 0::BIGINT) AS player_name_code,
    unnest(range(150)) AS slot, unnest([team, pos]) AS text,
    unnest([NULL, NULL, games_played::DOUBLE] || metrics) AS number
FROM totals
