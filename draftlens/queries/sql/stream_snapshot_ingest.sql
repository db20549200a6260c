-- uses: file_lines
SELECT * EXCLUDE (is_first, is_latest, good) FROM file_lines WHERE is_first AND good
