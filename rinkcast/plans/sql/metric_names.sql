-- Each metric's name and its place, from 1, in a row's list.
SELECT row_number() OVER () AS slot, column_name AS metric
FROM (DESCRIBE situation_stats)
WHERE column_type = 'DOUBLE'
