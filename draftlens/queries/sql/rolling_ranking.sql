WITH sums AS (
    SELECT a.market_id, as_of, player,
           if(count(adp * picks) = count(*), sum(adp * picks), NULL) AS total,
           if(count(picks) = count(*), sum(picks), NULL)::BIGINT AS picks
    FROM (SELECT DISTINCT market_id, scrape_date AS as_of FROM adp_snapshots) d
    JOIN adp_snapshots a ON a.market_id = d.market_id AND scrape_date BETWEEN as_of - 7 AND as_of
    GROUP BY a.market_id, as_of, player
)
SELECT market_id, as_of, player, picks,
       round_even((total * 100)::BIGINT / nullif(10 * picks, 0), 0) / 10 AS adp,
       row_number() OVER (PARTITION BY market_id, as_of ORDER BY adp, player)::INT AS rk
FROM sums
