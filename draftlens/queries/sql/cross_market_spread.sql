-- uses: daily_quotes
SELECT player, scrape_date, count(*) AS markets, min(adp) AS min_adp, max(adp) AS max_adp,
       median((adp * 100)::BIGINT) / 100 AS median_adp, stddev_samp(adp) AS sd_adp,
       first(market_id ORDER BY adp DESC, market_id) AS latest_market_id
FROM daily_quotes
GROUP BY player, scrape_date
HAVING count(*) >= 2
