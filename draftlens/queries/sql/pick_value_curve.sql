-- uses: clean_names, season_results
-- A pick's value is the least, over all starts up to it, of the greatest mean of a stretch over it.
WITH finished AS (
    SELECT full_player_name AS clean_name, fp
    FROM season_results
    QUALIFY count(*) OVER (PARTITION BY full_player_name) = 1
), means AS (
    SELECT market_id, pick, count(*) AS n, avg(fp) AS mean_fp
    FROM (SELECT DISTINCT * FROM draft_picks)
    JOIN clean_names USING (player) JOIN finished USING (clean_name)
    GROUP BY ALL
), stretches AS (
    SELECT market_id, a.pick AS start, b.pick,
           sum(b.n * b.mean_fp) OVER so_far / sum(b.n) OVER so_far AS mean
    FROM means a JOIN means b USING (market_id)
    WHERE a.pick <= b.pick
    WINDOW so_far AS (PARTITION BY market_id, a.pick ORDER BY b.pick)
), best AS (
    SELECT *, max(mean) OVER (PARTITION BY market_id, start ORDER BY pick DESC) AS highest
    FROM stretches
)
SELECT market_id, pick, n, mean_fp, min(highest) AS value
FROM means JOIN best USING (market_id, pick)
GROUP BY ALL
