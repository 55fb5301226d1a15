-- reads: named_entries
SELECT draft_id, list_kind, list_rank, player_name, team FROM named_entries
