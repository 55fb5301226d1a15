-- reads: named_entries
SELECT folded_name, count(*) AS n_lists, min(list_rank) AS best_rank, max(list_rank) AS worst_rank,
    avg(list_rank) AS mean_rank,
    row_number() OVER (ORDER BY mean_rank, n_lists DESC, folded_name) AS consensus_rank
FROM (
    SELECT draft_id, folded_name, min(list_rank) AS list_rank
    FROM named_entries WHERE list_kind = 'public' GROUP BY ALL
)
GROUP BY folded_name
