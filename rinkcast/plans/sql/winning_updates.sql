-- Each key's latest update, with the number of its distinct updates.
SELECT *, count(*) OVER (PARTITION BY player_id, season, situation) AS n_updates
FROM (SELECT DISTINCT * FROM situation_updates)
QUALIFY row_number() OVER (
    PARTITION BY player_id, season, situation ORDER BY issued_at DESC, update_id DESC
) = 1
