-- reads: list_entries
SELECT draft_id, line_no, try_cast(part.rank AS BIGINT) AS list_rank,
    nullif(part.name, '') AS player_name, nullif(upper(part.team), '') AS team,
    nullif(part.pos, '') AS pos, try_cast(part.pos_rank AS BIGINT) AS pos_rank,
    if(regexp_full_match(part.team, '[A-Z]+'), part.name, NULL) AS strict_name
FROM (
    SELECT *, regexp_extract(
        entry,
        '(?s)^([0-9]{1,9})\. *([^ ].*?) *, *([A-Za-z]{2,}) *\((?:([A-Z]*)([0-9]{0,9})\))?',
        ['rank', 'name', 'team', 'pos', 'pos_rank']
    ) AS part
    FROM list_entries
    WHERE list_kind = 'public'
)
