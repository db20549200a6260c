WITH latest AS (
    FROM adp_snapshots QUALIFY scrape_date = max(scrape_date) OVER (PARTITION BY market_id)
), ranks AS (
    SELECT market_id, player, min(rk)::BIGINT AS rk
    FROM latest
    WHERE player IS NOT NULL AND rk IS NOT NULL
    GROUP BY ALL
)
SELECT a.market_id AS market_a, b.market_id AS market_b, count(*) AS shared_players,
       nullif(corr(a.rk, b.rk), 'NaN'::DOUBLE) AS estimate, avg(abs(a.rk - b.rk)) AS mean_gap
FROM ranks a JOIN ranks b ON a.player = b.player AND a.market_id < b.market_id
GROUP BY market_a, market_b
HAVING count(*) >= 10
