WITH days AS (
    SELECT market_id, player, scrape_date, min(rk) AS rk
    FROM adp_snapshots
    WHERE player IS NOT NULL AND rk IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(scrape_date) OVER own AS prev_date, lag(rk) OVER own AS prev_rk,
       rk - prev_rk AS move, (scrape_date - prev_date)::INT AS gap_days, min(rk) OVER own AS best_rk
FROM days
WINDOW own AS (PARTITION BY market_id, player ORDER BY scrape_date)
