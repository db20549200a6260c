-- Each page's board: its status, and the cell texts of its header and other rows.
WITH tails AS (
    SELECT * EXCLUDE html,
           regexp_extract_all(
               regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
               '(?s)(?i:<table(?:\s[^>]*)?\sid)\s*=\s*'
                   || '(?:"adp"[^>]*|''adp''[^>]*|adp(?:\s[^>]*)?)>(.*)',
               1
           )[1] AS tail
    FROM captured_pages
), bodies AS (
    SELECT *, regexp_extract_all(tail, '(?is)^(.*?)</table\s*>', 1)[1] AS body FROM tails
), cells AS (
    SELECT capture_id, row_num, cell_num, regexp_replace(cell, '<[^>]*>', '', 'g') AS raw
    FROM bodies,
         unnest(regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr>', 1))
             WITH ORDINALITY r(markup, row_num),
         unnest(regexp_extract_all(markup, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1))
             WITH ORDINALITY c(cell, cell_num)
), decoded AS (
    SELECT *, array_to_string([
               CASE WHEN piece SIMILAR TO '&#[0-9]+;' THEN chr(piece[3:-2]::INT)
                    WHEN piece SIMILAR TO '&#x\w+;' THEN chr(('0' || piece[3:-2])::INT)
                    ELSE coalesce(MAP {
                        '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                        '&nbsp;': ' '
                    }[piece], piece) END
               FOR piece IN regexp_extract_all(raw, '&#?\w+;|&|[^&]+')
           ], '') AS text
    FROM cells
), table_rows AS (
    SELECT capture_id, row_num,
           list(trim(regexp_replace(text, '[\s\x{a0}]+', ' ', 'g')) ORDER BY cell_num) AS texts
    FROM decoded
    GROUP BY ALL
), grids AS (
    SELECT capture_id, list(texts ORDER BY row_num) AS grid FROM table_rows GROUP BY ALL
)
SELECT capture_id, market_id, start_date, scrape_date, captured_at,
       CASE WHEN tail IS NULL THEN 'no_table'
            WHEN NOT regexp_matches(body, '(?i)<table\b|<t[dh]\b[^>]*\s(col|row)span\b')
                 AND list_has_all(grid[1], [
                     'Rk', 'Player', 'Team', 'Position(s)', 'ADP', 'Min', 'Max', '# Picks'
                 ]) THEN 'ok'
            ELSE 'bad_table' END AS status,
       grid[1] AS header, grid[2:] AS data_rows
FROM bodies LEFT JOIN grids USING (capture_id)
