"""DuckDB SQL reference implementations of selected corpus queries, used by the tests."""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH pages AS MATERIALIZED (
    SELECT doc_id, source, text, row_number() OVER () AS page,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (
        SELECT page, source, site_pages, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM pages
    )
), judged AS (
    SELECT *, bare != '' AND seen >= 3 AND seen / site_pages > 0.02 AS dropped
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS seen FROM lines)
), cleaned AS (
    SELECT page, count(*) FILTER (dropped) AS dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY page
)
SELECT doc_id, source, cleaned.text, coalesce(dropped_lines, 0) AS dropped_lines
FROM pages LEFT JOIN cleaned USING (page)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), records AS (
    SELECT *, payload_bytes >= 100 AND page_id IS DISTINCT FROM original AS revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(revisit, 'revisit', 'response') AS record_type, if(revisit, original, NULL) AS refers_to
FROM records
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, instr(filter_order, letter)::INT AS step, letter
    FROM orders JOIN letters ON length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), tested AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * list_unique(words) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), played AS (
    SELECT *, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM tested, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (arrives AND NOT fails) AS kept,
        count(*) FILTER (arrives AND fails) AS removed,
        count(*) FILTER (fails AND NOT arrives) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
        count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost
    FROM played GROUP BY ALL
)
SELECT * EXCLUDE letter, (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""
