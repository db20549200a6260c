-- uses: page_rows
SELECT * EXCLUDE start_date FROM page_rows WHERE start_date IS NULL
