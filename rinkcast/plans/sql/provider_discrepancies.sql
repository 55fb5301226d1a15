-- reads: linked_pairs
SELECT s.player_id, s.season, b.file_name, b.line_no, category, stats_value,
    box_value::DOUBLE AS box_value, (stats_value - box_value) * weight AS points_effect
FROM linked_pairs, LATERAL (VALUES
    ('goals', s.i_f_goals, b.goals, 5),
    ('assists', s.i_f_primaryassists + s.i_f_secondaryassists, b.assists, 3),
    ('pim', s.i_f_penalityminutes, b.pim, -0.25),
    ('blocked_shots', s.shotsblockedbyplayer, b.blocked_shots, 0.75)
) AS compared(category, stats_value, box_value, weight)
WHERE stats_value <> box_value
