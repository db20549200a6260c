-- uses: page_rows
SELECT capture_id, row_num - 1 AS row_index, market_id, rk, player, team, position, adp, min_pick,
       max_pick, picks, start_date, scrape_date
FROM page_rows
WHERE start_date IS NOT NULL
