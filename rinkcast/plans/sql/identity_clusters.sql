WITH RECURSIVE uses AS (
    SELECT DISTINCT player_id, player_name || '-' || if(team = 'ARI', 'UTA', team) AS name_key
    FROM situation_stats
    WHERE name_key IS NOT NULL
), reached(player_id, other) AS (
    SELECT player_id, player_id FROM uses
    UNION
    SELECT reached.player_id, far.player_id
    FROM reached
    JOIN uses AS near ON near.player_id = reached.other
    JOIN uses AS far USING (name_key)
), clusters AS (
    SELECT player_id, min(other) AS cluster_id FROM reached GROUP BY player_id
)
SELECT player_id, cluster_id, n_players, n_keys
FROM clusters
JOIN (
    SELECT cluster_id, count(DISTINCT player_id) AS n_players, count(DISTINCT name_key) AS n_keys
    FROM clusters JOIN uses USING (player_id)
    GROUP BY cluster_id
) USING (cluster_id)
