SELECT issued_at::DATE AS issue_day, team, count(*) AS n_updates,
    count(*) FILTER (season <= 2024) AS n_corrections,
    count(*) FILTER (received_at > issued_at + INTERVAL 24 HOUR) AS n_late,
    floor(max(epoch_us(received_at) - epoch_us(issued_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT update_id, issued_at, received_at, season, team FROM situation_updates)
GROUP BY issue_day, team
