SELECT season, posteam, game_id,
       row_number() OVER (PARTITION BY season, posteam ORDER BY game_id)::INT AS game_num
FROM play_by_play
WHERE season = 2020 AND week <= 16 AND posteam IS NOT NULL
GROUP BY season, posteam, game_id
