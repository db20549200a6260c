-- uses: counted_plays
SELECT posteam, rusher_player_id AS player_id, season, week, game_id, count(*) AS carries,
       sum(coalesce(yards_gained, 0))::BIGINT AS yards,
       if(count(rush_touchdown) = count(*), sum(rush_touchdown), NULL)::BIGINT AS tds,
       if(count(fumble_lost) = count(*), sum(fumble_lost), NULL)::BIGINT AS rush_fum
FROM counted_plays
WHERE play_type = 'run' AND down IS NOT NULL
GROUP BY ALL
