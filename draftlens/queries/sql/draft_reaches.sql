-- uses: daily_quotes
SELECT p.market_id, draft_id, seat, count(*) AS picks, count(adp) AS priced,
       sum(adp - pick)::DOUBLE AS total_reach, max(adp - pick)::DOUBLE AS max_reach
FROM (SELECT DISTINCT * FROM draft_picks WHERE player IS NOT NULL) p
ASOF LEFT JOIN daily_quotes q
    ON q.market_id = p.market_id AND q.player = p.player AND p.draft_date > q.scrape_date
GROUP BY p.market_id, draft_id, seat
