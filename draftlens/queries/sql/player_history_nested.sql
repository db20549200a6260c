SELECT market_id, player, count(*) AS n, min(scrape_date) AS first_date,
       max(scrape_date) AS last_date,
       list(
           struct_pack(scrape_date, rk, adp, picks, team, position)
           ORDER BY scrape_date, rk, adp, picks, team, position
       ) AS history
FROM adp_snapshots
GROUP BY market_id, player
