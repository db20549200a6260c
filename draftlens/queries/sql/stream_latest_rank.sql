SELECT market_id, player, min(scrape_date) OVER own AS first_date, scrape_date AS last_date, rk,
       adp, picks, team, position
FROM adp_snapshots
WHERE player IS NOT NULL
WINDOW own AS (PARTITION BY market_id, player)
QUALIFY row_number() OVER (own ORDER BY scrape_date DESC, rk, adp, picks, team, position) = 1
