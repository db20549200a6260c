-- uses: player_draft_values
SELECT market_id, player,
       (round(100 * sum(coalesce(pick, 281)) / count(*)) / 100)::DECIMAL(7, 2) AS adp,
       min(pick) AS min_pick, max(pick) AS max_pick, count(pick) AS picks, count(*) AS drafts
FROM player_draft_values
GROUP BY market_id, player
