WITH plays AS (
    SELECT *, count(*) AS copies FROM play_by_play GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN week IS NULL OR game_id IS NULL OR play_id IS NULL THEN 'unkeyed'
        WHEN count(*) OVER (PARTITION BY season, game_id, play_id) > 1 THEN 'conflicting'
        WHEN play_type = 'pass' AND passer_player_id IS NULL
            OR play_type = 'run' AND rusher_player_id IS NULL
            OR play_type IN ('pass', 'run') AND (
                posteam IS NULL OR yards_gained IS NULL OR len(list_filter(
                    [sack, touchdown, interception, complete_pass, pass_touchdown, rush_touchdown,
                     fumble_lost], lambda flag: flag IN (0, 1))) < 7) THEN 'incomplete'
        ELSE 'sound' END AS verdict
    FROM plays
), strangers AS (
    SELECT DISTINCT season, game_id, id
    FROM play_by_play, unnest([passer_player_id, rusher_player_id, receiver_player_id]) AS ids(id)
    WHERE id IS NOT NULL AND NOT EXISTS (FROM roster WHERE player_id = id)
)
SELECT season, game_id, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (verdict = 'unkeyed') AS unkeyed,
       count(*) FILTER (verdict = 'conflicting') AS conflicting,
       count(*) FILTER (verdict = 'incomplete') AS incomplete,
       count(*) FILTER (verdict = 'sound') AS sound,
       (SELECT count(*) FROM strangers
        WHERE season = judged.season AND game_id IS NOT DISTINCT FROM judged.game_id
       ) AS unlisted_players
FROM judged
GROUP BY season, game_id
