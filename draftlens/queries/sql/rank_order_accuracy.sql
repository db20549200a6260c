-- uses: finish_pairs
WITH places AS (
    SELECT *,
           rank() OVER (pairs ORDER BY overall_rank) + count(*) OVER (pairs ORDER BY overall_rank)
               AS x,
           rank() OVER (pairs ORDER BY finish) + count(*) OVER (pairs ORDER BY finish) AS y
    FROM finish_pairs
    WINDOW pairs AS (PARTITION BY market_id, scrape_date, position, finish IS NULL)
)
SELECT market_id, scrape_date, position, count(finish) AS n,
       if(n >= 3, nullif(corr(x, y) FILTER (finish IS NOT NULL), 'NaN'::DOUBLE), NULL) AS rho
FROM places
GROUP BY market_id, scrape_date, position
