-- uses: draft_trend, clean_names, season_results
WITH moves AS (
    SELECT position, rookie, ['riser', 'flat', 'faller'][sign(diff) + 2] AS direction, diff,
           (SELECT list(fp) FROM season_results WHERE full_player_name = clean_name) AS points
    FROM draft_trend LEFT JOIN clean_names USING (player)
    WHERE position != 'TDSP'
)
SELECT position, rookie, direction, count(*) AS entries, avg(diff) AS mean_diff,
       len(flatten(list(points))) AS pairs, list_avg(flatten(list(points))) AS mean_fp
FROM moves
GROUP BY position, rookie, direction
