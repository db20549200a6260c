-- uses: clean_names
WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY market_id, scrape_date ORDER BY rk, player, position
           )::INT AS overall_rank
    FROM adp_snapshots
)
SELECT market_id, scrape_date, overall_rank,
       row_number() OVER (
           PARTITION BY market_id, scrape_date, position ORDER BY overall_rank
       )::INT AS position_rank,
       rk, player, clean_name, position
FROM numbered LEFT JOIN clean_names USING (player)
