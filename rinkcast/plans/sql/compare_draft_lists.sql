-- reads: named_entries
SELECT draft_id, folded_name, min(list_rank) FILTER (list_kind = 'own') AS own_rank,
    min(list_rank) FILTER (list_kind = 'public') AS public_rank,
    public_rank - own_rank AS rank_gap
FROM named_entries
GROUP BY draft_id, folded_name
