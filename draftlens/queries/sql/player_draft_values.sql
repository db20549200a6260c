-- Every player of a market in every one of its 12-team drafts, with the pick there, if any.
WITH used AS (FROM draft_picks WHERE num_teams = 12)
SELECT market_id, draft_id, last_pick, player, pick
FROM (SELECT market_id, draft_id, max(pick) AS last_pick FROM used GROUP BY ALL)
JOIN (SELECT DISTINCT market_id, player FROM used WHERE player IS NOT NULL) USING (market_id)
LEFT JOIN (SELECT market_id, draft_id, player, min(pick) AS pick FROM used GROUP BY ALL)
    USING (market_id, draft_id, player)
