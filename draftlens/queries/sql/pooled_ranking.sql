WITH players AS (
    SELECT player, position, count(DISTINCT market_id) AS markets, sum(picks)::BIGINT AS picks,
           round_even((sum(adp * picks) * 100)::BIGINT / (10 * sum(picks)), 0) / 10 AS adp
    FROM adp_snapshots
    WHERE player IS NOT NULL AND adp IS NOT NULL AND picks > 0
    GROUP BY player, position
)
SELECT *, row_number() OVER (ORDER BY adp, player, position) AS rk,
       row_number() OVER (PARTITION BY position ORDER BY adp, player) AS position_rank
FROM players
