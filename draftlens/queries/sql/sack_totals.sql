-- uses: counted_plays
SELECT passer_player_id AS player_id, season, game_id, count(*) AS sacks,
       coalesce(sum(yards_gained), 0)::BIGINT AS sack_yards,
       coalesce(sum(fumble_lost), 0)::BIGINT AS sack_fum
FROM counted_plays
WHERE season = 2020 AND passer_player_id IS NOT NULL AND down IS NOT NULL AND sack = 1
GROUP BY ALL
