WITH points AS (
    SELECT *, (year(scrape_date) - 2020) * 365 + dayofyear(scrape_date) AS x
    FROM adp_snapshots
    WHERE player IS NOT NULL AND rk IS NOT NULL
)
SELECT market_id, player, count(*) AS n, avg(rk) AS mean_rk, max(scrape_date) AS last_date,
       if(min(x) < max(x), 365 * regr_slope(rk, x), NULL) AS estimate
FROM points
GROUP BY market_id, player
