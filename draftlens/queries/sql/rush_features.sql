SELECT season, play_id, game_id, yardline_100, (0.1 * yards_gained + 6 * touchdown)::DOUBLE AS fp,
       position, season - median(season) OVER () AS season_c
FROM play_by_play LEFT JOIN roster ON player_id = rusher_player_id
WHERE week <= 16 AND rusher_player_id IS NOT NULL
QUALIFY position IS NOT NULL
