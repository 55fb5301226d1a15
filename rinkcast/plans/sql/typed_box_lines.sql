-- Box-score lines of the finished seasons with their counts as integers.
WITH lines AS (
    SELECT *, try_cast(regexp_extract(file_name, '([0-9]{4})\.csv$', 1) AS INTEGER) AS season
    FROM box_scores
    WHERE line_no > 2
)
SELECT file_name, line_no, season, player_name, team, pos,
    try_cast(COLUMNS(* EXCLUDE (file_name, line_no, season, player_name, team, pos)) AS INTEGER)
FROM lines
WHERE season BETWEEN 2010 AND 2024
    AND regexp_full_match(
        COLUMNS(* EXCLUDE (file_name, line_no, season, player_name, team, pos)),
        ' *([+-]?[0-9]{1,9})? *'
    ) IS NOT FALSE
