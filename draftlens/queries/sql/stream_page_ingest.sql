-- uses: page_extract_status
SELECT s.market_id, s.scrape_date, count(*) OVER same_day AS attempts, status,
       if(status = 'no_table', NULL, capture_id) AS capture_id, n_rows
FROM page_extract_status s JOIN captured_pages p USING (capture_id)
WHERE start_date IS NULL
WINDOW same_day AS (PARTITION BY s.market_id, s.scrape_date)
QUALIFY row_number() OVER (same_day ORDER BY status = 'no_table', captured_at, p.capture_id) = 1
