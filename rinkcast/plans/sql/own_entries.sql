-- reads: list_entries
SELECT draft_id, line_no, row_number() OVER (PARTITION BY draft_id ORDER BY line_no) AS list_rank,
    nullif(trim(regexp_replace(entry, '-[^-]*$', ''), ' '), '') AS player_name,
    nullif(upper(trim(regexp_extract(entry, '-([^-]*)$', 1), ' ')), '') AS team
FROM list_entries
WHERE list_kind = 'own'
