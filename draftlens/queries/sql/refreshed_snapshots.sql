-- uses: snapshot_folder_load, daily_page_extract, daily_snapshot_backfill
SELECT * FROM snapshot_folder_load
UNION ALL BY NAME
SELECT * FROM daily_page_extract SEMI JOIN daily_snapshot_backfill USING (capture_id)
