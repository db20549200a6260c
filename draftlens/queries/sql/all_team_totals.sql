-- uses: counted_plays
SELECT season, posteam, game_id, count(*) FILTER (play_type = 'run') AS team_carries,
       count(*) FILTER (is_target) AS team_targets,
       coalesce(sum(air_yards) FILTER (is_target), 0)::BIGINT AS team_air_yards
FROM (
    SELECT *, play_type = 'pass' AND down IS NOT NULL AND sack != 1 AS is_target FROM counted_plays
)
GROUP BY season, posteam, game_id
