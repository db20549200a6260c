SELECT market_id, num_teams, ceil(pick / num_teams)::INT AS round_num, position, count(*) AS picks,
       picks / sum(picks) OVER (PARTITION BY market_id, num_teams, round_num) AS share,
       sum(picks) OVER (PARTITION BY market_id, num_teams, position ORDER BY round_num)::BIGINT
           AS picks_so_far
FROM (SELECT DISTINCT * FROM draft_picks)
WHERE player IS NOT NULL AND pick > 0 AND num_teams > 0
GROUP BY market_id, num_teams, round_num, position
