-- uses: counted_plays
WITH passes AS (
    SELECT posteam, passer_player_id AS player_id, season, week, game_id, count(*) AS attempts,
           sum(coalesce(complete_pass, 0))::BIGINT AS completions,
           sum(coalesce(yards_gained, 0))::BIGINT AS yards,
           if(count(pass_touchdown) = count(*), sum(pass_touchdown), NULL)::BIGINT AS tds,
           if(count(interception) = count(*), sum(interception), NULL)::BIGINT AS ints,
           sum(coalesce(air_yards, 0))::BIGINT AS air_yards,
           sum(coalesce(yards_after_catch, 0))::BIGINT AS yac
    FROM counted_plays
    WHERE passer_player_id IS NOT NULL AND down IS NOT NULL AND sack != 1
    GROUP BY ALL
), sacked AS (
    SELECT passer_player_id, season, game_id, count(*) AS n, sum(yards_gained) AS yards,
           sum(fumble_lost) AS fumbles
    FROM counted_plays
    WHERE down IS NOT NULL AND sack = 1
    GROUP BY ALL
)
SELECT p.*, coalesce(s.n, 0) AS sacks, coalesce(s.yards, 0)::BIGINT AS sack_yards,
       coalesce(s.fumbles, 0)::BIGINT AS sack_fum
FROM passes p
LEFT JOIN sacked s
    ON s.passer_player_id = p.player_id AND s.season = p.season
    AND s.game_id IS NOT DISTINCT FROM p.game_id
