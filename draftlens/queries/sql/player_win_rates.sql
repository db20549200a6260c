-- uses: drafted_team_standings, draft_log_validation
WITH sound AS (
    SELECT market_id, draft_id, seat, points, place,
           count(*) OVER (PARTITION BY market_id, draft_id) AS seats
    FROM drafted_team_standings JOIN draft_log_validation USING (market_id, draft_id)
    WHERE is_valid
), held AS (
    SELECT market_id, draft_id, seat, player, min(pick) AS pick
    FROM draft_picks
    WHERE player IS NOT NULL
    GROUP BY ALL
)
SELECT market_id, player, count(*) AS squads, count(*) FILTER (place = 1) AS wins,
       wins / squads AS win_rate, sum(1 / seats) AS expected_wins, wins / expected_wins AS lift,
       avg(pick) AS mean_pick, avg(points) AS mean_points
FROM held JOIN sound USING (market_id, draft_id, seat)
GROUP BY market_id, player
