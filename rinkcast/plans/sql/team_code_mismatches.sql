-- reads: link_providers, team_aliases
WITH counts AS (
    SELECT coalesce(b.today, box_team) AS box_team, coalesce(s.today, stats_team) AS stats_team,
        count(*) AS n_pairs, min(season) AS first_season, max(season) AS last_season
    FROM link_providers
    LEFT JOIN team_aliases AS b ON box_team = b.former
    LEFT JOIN team_aliases AS s ON stats_team = s.former
    WHERE box_team IS NOT NULL AND stats_team IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY box_team) AS share
FROM counts
QUALIFY box_team <> stats_team
