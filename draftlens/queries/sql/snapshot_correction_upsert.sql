-- uses: snapshot_folder_load
WITH batch AS (
    SELECT market_id, scrape_date, rk, player, team, position, adp, min_pick, max_pick, picks
    FROM snapshot_folder_load
    WHERE start_date IS NULL
)
SELECT *, 'file' AS origin FROM batch
UNION ALL
SELECT *, 'stored' FROM adp_snapshots ANTI JOIN batch USING (market_id, scrape_date)
