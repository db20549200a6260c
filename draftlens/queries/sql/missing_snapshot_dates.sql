WITH markets AS (
    SELECT market_id, make_timestamp(epoch_us(max(arrived_at)))::DATE AS end_date
    FROM snapshot_files
    GROUP BY market_id
), days AS (
    SELECT market_id, day::DATE AS scrape_date, 'ADP_' || scrape_date || '.csv' AS file_name,
           strftime(scrape_date, '%m/%d/%Y') AS form_date,
           (end_date - scrape_date)::INT AS days_behind
    FROM markets, unnest(range(DATE '2020-02-04', end_date, INTERVAL 1 DAY)) d(day)
)
SELECT * FROM days ANTI JOIN snapshot_files USING (market_id, file_name)
