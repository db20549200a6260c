-- uses: page_tables
SELECT capture_id, market_id, scrape_date, status, if(status = 'ok', len(data_rows), 0) AS n_rows
FROM page_tables
