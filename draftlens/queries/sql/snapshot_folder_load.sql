-- uses: file_lines
SELECT * EXCLUDE (is_first, is_latest, good),
       year(scrape_date) + dayofyear(scrape_date) / 365 AS year
FROM file_lines
WHERE is_latest AND good
