-- reads: pivot_situations, metric_names
SELECT player_id, season, metric, metrics_all[slot] AS reported,
    metrics_5on5[slot] + metrics_5on4[slot] + metrics_4on5[slot] + metrics_other[slot] AS summed
FROM pivot_situations, metric_names
WHERE metric <> 'icetimerank' AND metric NOT LIKE '%percentage' AND abs(reported - summed) > 0.025
