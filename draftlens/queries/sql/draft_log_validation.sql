WITH marked AS (
    SELECT *, count(DISTINCT pick) OVER (
               PARTITION BY market_id, draft_id, player, team, position
           ) > 1 AS taken_twice
    FROM draft_picks
)
SELECT market_id, draft_id, max(num_teams) AS num_teams, count(*) AS n_rows,
       count(DISTINCT pick) AS n_picks, max(pick) AS last_pick,
       greatest(last_pick, 0) - count(DISTINCT pick) FILTER (pick >= 1) AS lost_picks,
       count(DISTINCT pick) FILTER (player IS NULL) AS skipped_picks,
       count(DISTINCT (player, team, position)) FILTER (player IS NOT NULL AND taken_twice)
           AS repeated_players,
       coalesce(
           lost_picks = 0 AND repeated_players = 0 AND max(num_teams) > 0
               AND last_pick % nullif(max(num_teams), 0) = 0,
           false
       ) AS is_valid
FROM marked
GROUP BY market_id, draft_id
