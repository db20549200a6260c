WITH selected AS (
    SELECT request_id, p.*, count(DISTINCT draft_id) OVER (PARTITION BY request_id) AS drafts,
           row_number() OVER (PARTITION BY request_id, draft_id, player ORDER BY pick) = 1 AS counts
    FROM range_requests r JOIN draft_picks p USING (market_id)
    WHERE draft_date BETWEEN start_date AND end_date
      AND (r.num_teams IS NULL OR r.num_teams = p.num_teams)
), players AS (
    SELECT request_id, market_id, player,
           last(team ORDER BY picked_at, draft_id, pick) AS team,
           last(position ORDER BY picked_at, draft_id, pick) AS position,
           281 * drafts + sum(pick - 281) FILTER (counts) AS total, min(pick) AS min_pick,
           max(pick) FILTER (counts) AS max_pick, count(*) FILTER (counts) AS picks, drafts,
           (round(100 * total / drafts) / 100)::DECIMAL(7, 2) AS adp
    FROM selected
    WHERE player IS NOT NULL
    GROUP BY request_id, market_id, player, drafts
)
SELECT request_id, market_id,
       row_number() OVER (PARTITION BY request_id ORDER BY adp, player)::INT AS rk,
       player, team, position, adp, min_pick, max_pick, picks, drafts
FROM players
