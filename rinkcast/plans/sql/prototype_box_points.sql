-- reads: typed_box_lines
SELECT file_name, line_no, season, player_name, (
        goals * 5.0 + assists * 3.0 + plus_minus * 1.5 - pim * 0.25 + pp_goals * 4.0
        + pp_assists * 2.0 + sh_goals * 6.0 + sh_assists * 4.0 + plus_minus * 5.0
    )::DOUBLE AS points
FROM typed_box_lines
WHERE points IS NOT NULL
