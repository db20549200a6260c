SELECT market_id, to_timestamp(floor(epoch(picked_at) / 3600) * 3600) AS hour_start,
       count(*) AS picks, count(*) FILTER (player IS NULL) AS skipped_picks,
       count(DISTINCT draft_id) AS active_drafts, count(*) FILTER (pick = 1) AS drafts_started
FROM (SELECT DISTINCT * FROM draft_picks)
GROUP BY market_id, hour_start
