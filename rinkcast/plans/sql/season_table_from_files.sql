-- The season table with the parsed downloads in the place of both archives.
-- reads: parsed_situation_files, parsed_box_files
WITH situation_stats AS (
    SELECT player_id, season, player_name, team, pos, situation, games_played, metrics,
        metrics[23] AS i_f_shotsongoal, metrics[28] AS i_f_goals,
        metrics[38] AS i_f_penalityminutes, metrics[40] AS i_f_hits, metrics[71] AS faceoffswon,
        metrics[72] AS faceoffslost, metrics[77] AS shotsblockedbyplayer
    FROM parsed_situation_files
), box_scores AS (
    SELECT file_name, line_no, NULL AS team, NULL AS pos,
        COLUMNS(* EXCLUDE (file_name, line_no, season))::VARCHAR
    FROM parsed_box_files
)
SELECT * FROM ({season_table})
