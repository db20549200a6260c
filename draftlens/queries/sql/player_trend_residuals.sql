WITH points AS (
    SELECT *, (year(scrape_date) - 2020) * 365 + dayofyear(scrape_date) AS x
    FROM adp_snapshots
    WHERE rk IS NOT NULL
)
SELECT market_id, player, scrape_date, rk,
       avg(rk) OVER own + if(
           min(x) OVER own = max(x) OVER own, 0, regr_slope(rk, x) OVER own * (x - avg(x) OVER own)
       ) AS fitted,
       rk - fitted AS residual
FROM points
WINDOW own AS (PARTITION BY market_id, player)
