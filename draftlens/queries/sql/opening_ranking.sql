WITH first_days AS (
    FROM adp_snapshots QUALIFY scrape_date <= min(scrape_date) OVER (PARTITION BY market_id) + 7
), sums AS (
    SELECT market_id, player,
           if(count(adp * picks) = count(*), sum(adp * picks), NULL) AS total,
           if(count(picks) = count(*), sum(picks), NULL)::BIGINT AS picks
    FROM first_days
    GROUP BY market_id, player
)
SELECT market_id, player, total::DOUBLE AS adp_agg, picks,
       round_even((total * 100)::BIGINT / nullif(10 * picks, 0), 0) / 10 AS adp,
       row_number() OVER (PARTITION BY market_id ORDER BY adp, player)::INT AS rk
FROM sums
