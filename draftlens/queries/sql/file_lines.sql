-- uses: file_versions
-- The non-empty lines of all files with a readable header, typed and checked.
WITH lines AS (
    SELECT file_id, market_id, is_first, is_latest,
           unnest(regexp_split_to_array(content, '\r?\n')) AS line,
           generate_subscripts(regexp_split_to_array(content, '\r?\n'), 1)::INT AS line_num
    FROM file_versions
), split AS (
    SELECT *, regexp_extract_all(',' || line, ',( *"(?:[^"]|"")*" *|[^,]*)', 1) AS raw,
           regexp_full_match(',' || line, '(, *("([^"]|"")*" *|[^ ",][^,]*)?)+') AS closed,
           [nullif(nullif(trim(
               if(trim(f, ' ')[1] = '"', replace(trim(f, ' ')[2:-2], '""', '"'), f), ' '
           ), ''), 'NA') FOR f IN raw] AS fields
    FROM lines
    WHERE line != ''
), texts AS (
    SELECT l.*, len(l.fields) = len(h.fields) AS whole,
           [l.fields[list_position(h.fields, title)] FOR title IN [
               'Rk', 'Player', 'Team', 'Position(s)', 'ADP', 'Min', 'Max', '# Picks', 'StartDate',
               'ScrapeDate'
           ]] AS t
    FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_num = 1
    WHERE h.closed AND list_has_all(
        h.fields, ['Rk', 'Player', 'Team', 'Position(s)', 'ADP', '# Picks', 'ScrapeDate']
    )
)
SELECT file_id, line_num, market_id,
       CASE WHEN t[1] SIMILAR TO '[0-9]{1,9}' THEN t[1]::INT END AS rk,
       t[2] AS player, t[3] AS team, t[4] AS position,
       CASE WHEN t[5] SIMILAR TO '[0-9]{1,5}(\.[0-9]{1,2})?' THEN t[5]::DECIMAL(7, 2) END AS adp,
       CASE WHEN t[6] SIMILAR TO '[0-9]{1,9}' THEN t[6]::INT END AS min_pick,
       CASE WHEN t[7] SIMILAR TO '[0-9]{1,9}' THEN t[7]::INT END AS max_pick,
       CASE WHEN t[8] SIMILAR TO '[0-9]{1,9}' THEN t[8]::INT END AS picks,
       CASE WHEN t[9] SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(t[9] AS DATE) END AS start_date,
       CASE WHEN t[10] SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(t[10] AS DATE) END AS scrape_date,
       is_first, is_latest,
       closed AND whole AND scrape_date IS NOT NULL
           AND (rk IS NULL) = (t[1] IS NULL) AND (adp IS NULL) = (t[5] IS NULL)
           AND (min_pick IS NULL) = (t[6] IS NULL) AND (max_pick IS NULL) = (t[7] IS NULL)
           AND (picks IS NULL) = (t[8] IS NULL) AND (start_date IS NULL) = (t[9] IS NULL) AS good
FROM texts
