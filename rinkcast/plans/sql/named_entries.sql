-- The entries of both kinds of list that have a name, with that name folded.
-- reads: public_entries, own_entries
SELECT *,
    regexp_replace(trim(lower(strip_accents(player_name)), ' '), ' +', ' ', 'g') AS folded_name
FROM (
    SELECT 'public' AS list_kind, * FROM public_entries
    UNION ALL BY NAME SELECT 'own' AS list_kind, * FROM own_entries
)
WHERE player_name IS NOT NULL
