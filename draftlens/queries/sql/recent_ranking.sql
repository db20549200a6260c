WITH last_days AS (
    FROM adp_snapshots QUALIFY scrape_date >= max(scrape_date) OVER (PARTITION BY market_id) - 7
), sums AS (
    SELECT market_id, player, position, team,
           if(count(adp * picks) = count(*), sum(adp * picks), NULL) AS total,
           if(count(picks) = count(*), sum(picks), NULL)::BIGINT AS picks
    FROM last_days
    GROUP BY market_id, player, position, team
)
SELECT market_id, player, position, team, total::DOUBLE AS adp_agg, picks,
       round_even((total * 100)::BIGINT / nullif(10 * picks, 0), 0) / 10 AS adp,
       row_number() OVER (PARTITION BY market_id ORDER BY adp, player, position, team)::INT AS rk,
       coalesce(picks > max(picks) OVER (PARTITION BY market_id) - 5, false) AS near_max
FROM sums
