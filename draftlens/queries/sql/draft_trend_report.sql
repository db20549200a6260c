-- uses: snapshot_folder_load as adp_snapshots, draft_trend
SELECT * FROM draft_trend
