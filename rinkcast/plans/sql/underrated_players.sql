-- reads: final_leaderboard, public_consensus
WITH best AS (
    SELECT *,
        regexp_replace(trim(lower(strip_accents(player_name)), ' '), ' +', ' ', 'g') AS folded_name
    FROM final_leaderboard
    QUALIFY place = min(place) OVER (PARTITION BY folded_name)
)
SELECT folded_name, player_id, prediction, mean_rank,
    row_number() OVER (ORDER BY place) AS model_rank,
    row_number() OVER (ORDER BY consensus_rank) AS public_rank,
    public_rank - model_rank AS rank_gap
FROM best JOIN public_consensus USING (folded_name)
QUALIFY rank_gap > 0
