WITH checked AS (
    SELECT *, (rk, player, team, position, adp, min_pick, max_pick, picks) AS whole_row,
           count(*) OVER (PARTITION BY market_id, scrape_date, player) > 1 AS name_repeats,
           rk IS NOT NULL AND adp < max(adp) OVER (
               PARTITION BY market_id, scrape_date ORDER BY rk::BIGINT
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS out_of_order
    FROM adp_snapshots
)
SELECT market_id, scrape_date, count(*) AS n_rows,
       n_rows - count(DISTINCT whole_row) AS repeated_rows,
       count(*) FILTER (
           (player || team || position || rk || adp || min_pick || max_pick || picks) IS NULL
       ) AS null_rows,
       count(DISTINCT player) FILTER (name_repeats) AS repeated_players,
       count(*) FILTER (min_pick > max_pick OR picks < 1) AS bad_ranges,
       list(rk ORDER BY rk) IS NOT DISTINCT FROM range(1, n_rows + 1) AS ranks_ok,
       count(*) FILTER (out_of_order) = 0 AS order_ok
FROM checked
GROUP BY market_id, scrape_date
