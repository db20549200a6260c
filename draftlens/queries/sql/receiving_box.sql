-- uses: all_receiving, all_team_totals
SELECT r.*, team_targets, team_air_yards
FROM all_receiving r
LEFT JOIN all_team_totals t
    ON t.season = r.season AND t.posteam IS NOT DISTINCT FROM r.posteam
    AND t.game_id IS NOT DISTINCT FROM r.game_id AND team_targets > 0
WHERE r.season = 2020
