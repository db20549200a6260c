WITH used AS (
    SELECT *, player IN (SELECT player FROM rookies WHERE rookie = 1) AS is_rookie
    FROM adp_snapshots
    WHERE position IS NOT NULL AND picks > 0
)
SELECT market_id, scrape_date, position, sum(picks)::BIGINT AS picks,
       sum(if(is_rookie, picks, 0))::BIGINT AS rookie_picks, rookie_picks / sum(picks) AS share,
       min(rk) FILTER (is_rookie) AS best_rookie_rk
FROM used
GROUP BY market_id, scrape_date, ROLLUP (position)
