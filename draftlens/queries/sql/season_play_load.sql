SELECT season, week, game_id, count(*) AS plays, count(DISTINCT play_id) AS distinct_plays,
       count(DISTINCT posteam) AS teams, game_id IS DISTINCT FROM '2011120406' AS in_scope
FROM play_by_play
WHERE season = 2020 AND week <= 16
GROUP BY season, week, game_id
