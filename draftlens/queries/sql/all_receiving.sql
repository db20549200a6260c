-- uses: counted_plays
SELECT posteam, receiver_player_id AS player_id, season, week, game_id, count(*) AS targets,
       if(count(complete_pass) = count(*), sum(complete_pass), NULL)::BIGINT AS catches,
       sum(coalesce(yards_gained, 0))::BIGINT AS yards,
       if(count(pass_touchdown) = count(*), sum(pass_touchdown), NULL)::BIGINT AS tds,
       if(count(fumble_lost) = count(*), sum(fumble_lost), NULL)::BIGINT AS rec_fum,
       sum(coalesce(air_yards, 0))::BIGINT AS air_yards,
       sum(coalesce(yards_after_catch, 0))::BIGINT AS yac
FROM counted_plays
WHERE receiver_player_id IS NOT NULL AND down IS NOT NULL
GROUP BY ALL
