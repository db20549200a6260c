-- uses: page_tables
WITH texts AS (
    SELECT capture_id, row_num::INT AS row_num, market_id, start_date, scrape_date,
           [nullif(cells[list_position(header, title)], '') FOR title IN [
               'Rk', 'Player', 'Team', 'Position(s)', 'ADP', 'Min', 'Max', '# Picks'
           ]] AS t
    FROM page_tables, unnest(data_rows) WITH ORDINALITY r(cells, row_num)
    WHERE status = 'ok'
)
SELECT * EXCLUDE t,
       CASE WHEN t[1] SIMILAR TO '[0-9]{1,9}' THEN t[1]::INT END AS rk,
       t[2] AS player, t[3] AS team, t[4] AS position,
       CASE WHEN t[5] SIMILAR TO '[0-9]{1,5}(\.[0-9]{1,2})?' THEN t[5]::DECIMAL(7, 2) END AS adp,
       CASE WHEN t[6] SIMILAR TO '[0-9]{1,9}' THEN t[6]::INT END AS min_pick,
       CASE WHEN t[7] SIMILAR TO '[0-9]{1,9}' THEN t[7]::INT END AS max_pick,
       CASE WHEN t[8] SIMILAR TO '[0-9]{1,9}' THEN t[8]::INT END AS picks
FROM texts
