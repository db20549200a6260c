-- uses: clean_names
-- Two forms are one edit apart if they agree before and after some place. DuckDB's own edit
-- distance counts bytes, which is wrong for accents.
WITH wanted AS (
    SELECT DISTINCT player,
           translate(clean_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ. ', 'abcdefghijklmnopqrstuvwxyz') AS a
    FROM adp_snapshots JOIN clean_names USING (player)
    ANTI JOIN roster ON full_player_name = clean_name
    WHERE position != 'TDSP'
), offered AS (
    SELECT DISTINCT full_player_name, translate(
               full_player_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ. ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS b
    FROM roster
), near AS MATERIALIZED (
    FROM wanted JOIN offered ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
)
SELECT player, full_player_name, (a != b)::INT AS distance
FROM near
WHERE list_bool_or([
    left(a, i - 1) = left(b, i - 1)
        AND substr(a, i + (length(a) >= length(b))::INT)
            = substr(b, i + (length(b) >= length(a))::INT)
    FOR i IN range(1, length(a) + 2)
])
