-- uses: clean_names, season_results
WITH names AS (
    SELECT player, clean_name,
           (SELECT count(*) FROM season_results WHERE full_player_name = clean_name) AS matches,
           count(*) AS n_rows, count(DISTINCT market_id) AS markets, min(rk) AS best_rk
    FROM adp_snapshots JOIN clean_names USING (player)
    WHERE position != 'TDSP'
    GROUP BY player, clean_name
)
SELECT player, clean_name, matches,
       CASE WHEN matches > 1 THEN 'ambiguous'
            WHEN clean_name IN (SELECT full_player_name FROM roster) THEN 'no_result'
            ELSE 'unknown' END AS reason,
       n_rows, markets, best_rk
FROM names
WHERE matches != 1
