-- uses: daily_adp_from_picks
WITH published AS (
    SELECT market_id, scrape_date, player,
           list(DISTINCT {'adp': adp, 'low': min_pick, 'high': max_pick, 'picks': picks}) AS versions,
           if(len(versions) = 1, versions[1], NULL) AS sole
    FROM adp_snapshots
    WHERE player IS NOT NULL
    GROUP BY market_id, scrape_date, player
)
SELECT market_id, scrape_date, player,
       CASE WHEN count(versions) OVER board = 0 THEN 'no_board'
            WHEN count(picks) OVER board = 0 THEN 'no_log'
            WHEN versions IS NULL THEN 'log_only'
            WHEN picks IS NULL THEN 'board_only'
            WHEN len(versions) > 1 THEN 'ambiguous'
            WHEN sole.adp = adp AND sole.low = min_pick AND sole.high = max_pick
                 AND sole.picks = picks THEN 'match'
            ELSE 'differs' END AS status,
       sole.adp AS board_adp, adp AS log_adp, (sole.adp - adp)::DECIMAL(8, 2) AS adp_gap,
       sole.picks::BIGINT AS board_picks, picks AS log_picks
FROM published FULL JOIN daily_adp_from_picks USING (market_id, scrape_date, player)
WINDOW board AS (PARTITION BY market_id, scrape_date)
