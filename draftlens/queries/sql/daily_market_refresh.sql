-- uses: refreshed_snapshots as adp_snapshots, draft_trend
SELECT * FROM draft_trend
