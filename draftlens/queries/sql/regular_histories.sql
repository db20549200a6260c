-- uses: recent_ranking, player_rank_slopes
-- The board rows of regularly drafted players, with their places among fallers and risers.
WITH regulars AS (
    SELECT s.*,
           row_number() OVER (market ORDER BY round(estimate, 6) DESC, s.player)::INT AS falling,
           row_number() OVER (market ORDER BY round(estimate, 6), s.player)::INT AS rising
    FROM player_rank_slopes s
    SEMI JOIN recent_ranking r
        ON r.market_id = s.market_id AND r.player IS NOT DISTINCT FROM s.player AND r.near_max
    WINDOW market AS (PARTITION BY s.market_id)
)
SELECT m.market_id, m.player, falling, rising, estimate, std_error, statistic, p_value, scrape_date,
       year(scrape_date) + dayofyear(scrape_date) / 365 AS year, rk, adp, picks, team, position
FROM regulars m
JOIN adp_snapshots a ON a.market_id = m.market_id AND a.player IS NOT DISTINCT FROM m.player
