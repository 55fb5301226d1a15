-- reads: link_depths
WITH dropped AS (
    SELECT *, regexp_replace(trim(lower(strip_accents(player_name)), ' '), ' +', ' ', 'g') AS name
    FROM link_depths
    WHERE depth < 4 AND player_name IS NOT NULL AND games + sog + hits IS NOT NULL
), pairs AS (
    SELECT s.season, s.player_id, s.player_name AS stats_name, b.file_name, b.line_no,
        b.player_name AS box_name, regexp_extract_all(s.name, '(?s).') AS stats_letters,
        regexp_extract_all(b.name, '(?s).') AS box_letters,
        list_distinct(stats_letters || box_letters) AS letters,
        abs(s.games - b.games) + abs(s.sog - b.sog) + abs(s.hits - b.hits) AS stat_distance
    FROM dropped AS s JOIN dropped AS b USING (season)
    WHERE s.side = 'stats' AND b.side = 'box' AND stat_distance <= 2
)
-- levenshtein counts bytes, so each letter of a pair is first given a one-byte stand-in.
SELECT season, player_id, stats_name, file_name, line_no, box_name,
    levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN stats_letters], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN box_letters], '')
    )::INTEGER AS name_distance,
    stat_distance
FROM pairs
WHERE name_distance = 0 OR (stat_distance = 0 AND name_distance <= 3)
