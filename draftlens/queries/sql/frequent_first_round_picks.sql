SELECT player, count(DISTINCT (draft_id, pick)) AS picks, sum(picks) OVER ()::BIGINT AS total
FROM draft_picks
WHERE player IS NOT NULL AND pick <= num_teams
GROUP BY player
QUALIFY 500 * picks >= total
