SELECT market_id, player, scrape_date, min(adp) AS adp
FROM adp_snapshots
WHERE player IS NOT NULL AND adp IS NOT NULL
GROUP BY ALL
