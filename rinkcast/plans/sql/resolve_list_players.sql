-- reads: named_entries, season_table
WITH counted AS (
    SELECT draft_id, line_no, entry.player_name, count(player_id) AS n_candidates,
        list(roster) AS named,
        list(roster) FILTER (roster.team = coalesce(today, entry.team)) AS on_team
    FROM named_entries AS entry
    LEFT JOIN team_aliases ON entry.team = former
    LEFT JOIN (SELECT * FROM season_table WHERE season = 2024) AS roster
        ON folded_name
        = regexp_replace(trim(lower(strip_accents(roster.player_name)), ' '), ' +', ' ', 'g')
    WHERE list_kind = 'public'
    GROUP BY draft_id, line_no, entry.player_name
), decided AS (
    SELECT *,
        CASE WHEN n_candidates = 0 THEN 'unknown' WHEN n_candidates = 1 THEN 'name'
            WHEN len(on_team) = 1 THEN 'team' ELSE 'ambiguous' END AS status,
        CASE status WHEN 'name' THEN named[1] WHEN 'team' THEN on_team[1] END AS player
    FROM counted
)
SELECT draft_id, line_no, player_name, n_candidates, status, player.player_id, player.points
FROM decided
