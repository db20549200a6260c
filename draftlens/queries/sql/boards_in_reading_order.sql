-- uses: snapshot_folder_load
SELECT market_id, scrape_date, player, position,
       row_number() OVER (PARTITION BY market_id, scrape_date ORDER BY file_name, line_num) AS rk
FROM snapshot_folder_load JOIN snapshot_files USING (file_id, market_id)
