-- uses: stream_page_ingest
WITH days AS (
    SELECT market_id, unnest(range(
               DATE '2020-02-04',
               (SELECT make_timestamp(epoch_us(max(captured_at)))::DATE FROM captured_pages),
               INTERVAL 1 DAY
           ))::DATE AS scrape_date
    FROM (SELECT DISTINCT market_id FROM captured_pages)
), marked AS (
    SELECT *, EXISTS (
               FROM snapshot_files f
               WHERE f.market_id = days.market_id AND file_name = 'ADP_' || scrape_date || '.csv'
           ) AS skipped
    FROM days
)
SELECT market_id, scrape_date, if(skipped, 'skipped', coalesce(p.status, 'no_page')) AS status,
       if(skipped, NULL, p.capture_id) AS capture_id,
       if(skipped OR p.capture_id IS NULL, NULL, p.n_rows) AS n_rows
FROM marked LEFT JOIN stream_page_ingest p USING (market_id, scrape_date)
