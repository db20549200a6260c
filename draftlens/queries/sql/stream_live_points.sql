-- uses: roster_players
WITH plays AS (
    SELECT DISTINCT * FROM play_by_play WHERE game_id IS NOT NULL
), credited AS (
    SELECT season, game_id, passer_player_id AS player_id,
           0.04 * yards_gained + 4 * touchdown - interception AS worth
    FROM plays
    WHERE sack = 0
    UNION ALL
    SELECT season, game_id, rusher_player_id, 0.1 * yards_gained + 6 * touchdown FROM plays
    UNION ALL
    SELECT season, game_id, receiver_player_id,
           0.5 * complete_pass + 0.1 * yards_gained + 6 * touchdown
    FROM plays
)
SELECT season, game_id, player_id, full_player_name, position, count(*) AS credits,
       coalesce(sum(worth), 0)::DOUBLE AS points
FROM credited LEFT JOIN roster_players USING (player_id)
WHERE player_id IS NOT NULL
GROUP BY ALL
