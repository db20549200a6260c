WITH days AS (
    FROM adp_snapshots
    WHERE player IS NOT NULL AND team IS NOT NULL AND position IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, player, scrape_date ORDER BY rk, team, position
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY market_id, player ORDER BY scrape_date)
           - row_number() OVER (PARTITION BY market_id, player, team, position ORDER BY scrape_date)
           AS island
    FROM days
), spells AS (
    SELECT market_id, player, team, position, min(scrape_date) AS valid_from, count(*) AS listed
    FROM islands
    GROUP BY market_id, player, team, position, island
)
SELECT market_id, player, row_number() OVER own::INT AS spell_num, team, position, valid_from,
       lead(valid_from) OVER own AS valid_to, listed AS days_listed
FROM spells
WINDOW own AS (PARTITION BY market_id, player ORDER BY valid_from)
