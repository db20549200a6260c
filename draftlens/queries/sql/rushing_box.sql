-- uses: all_rushing, all_team_totals
SELECT r.*, team_carries, row_number() OVER (
           PARTITION BY r.posteam
           ORDER BY carries DESC, yards DESC, tds DESC, player_id, week, r.game_id
       )::INT AS team_order
FROM all_rushing r
JOIN all_team_totals t
    ON t.season = r.season AND t.posteam IS NOT DISTINCT FROM r.posteam
    AND t.game_id IS NOT DISTINCT FROM r.game_id
WHERE r.season = 2020
