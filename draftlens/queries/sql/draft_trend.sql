-- uses: opening_ranking, recent_ranking
SELECT r.market_id, r.player, position, team, r.picks, r.adp, r.rk,
       coalesce(o.rk, 300) AS start_rank, r.rk - start_rank AS diff,
       row_number() OVER (PARTITION BY r.market_id, position ORDER BY r.rk)::INT AS rank,
       coalesce(position, 'NA') || rank AS pos_rank,
       coalesce(r.player IN (SELECT player FROM rookies WHERE rookie = 1), false)::INT AS rookie
FROM recent_ranking r
LEFT JOIN opening_ranking o ON o.market_id = r.market_id AND o.player IS NOT DISTINCT FROM r.player
WHERE r.rk <= 250
