-- uses: daily_requests as range_requests, range_adp
SELECT b.market_id, end_date AS scrape_date, b.* EXCLUDE (request_id, market_id)
FROM range_adp b JOIN daily_requests USING (request_id)
