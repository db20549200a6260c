WITH days AS (
    SELECT market_id, player, scrape_date, min(rk) AS rk
    FROM adp_snapshots
    WHERE player IS NOT NULL AND rk IS NOT NULL
    GROUP BY ALL
), splits AS (
    SELECT market_id, player, count(*) OVER whole AS days, scrape_date AS change_date,
           avg(rk) OVER earlier AS rk_before, avg(rk) OVER later AS rk_after,
           count(*) OVER earlier * var_pop(rk) OVER earlier
               + count(*) OVER later * var_pop(rk) OVER later AS cost,
           count(*) OVER whole * var_pop(rk) OVER whole AS total
    FROM days
    WINDOW whole AS (PARTITION BY market_id, player),
           earlier AS (PARTITION BY market_id, player ORDER BY scrape_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY market_id, player ORDER BY scrape_date
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 3 AND count(*) OVER later >= 3
), cheapest AS (
    FROM splits QUALIFY cost <= min(cost) OVER (PARTITION BY market_id, player) + 1e-6
)
SELECT market_id, player, days, change_date, rk_before, rk_after, rk_after - rk_before AS shift,
       1 - cost / nullif(total, 0) AS explained
FROM cheapest
QUALIFY row_number() OVER (PARTITION BY market_id, player ORDER BY change_date) = 1
