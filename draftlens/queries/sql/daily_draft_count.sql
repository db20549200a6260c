SELECT market_id, scrape_date, max(picks) AS picks FROM adp_snapshots GROUP BY ALL
