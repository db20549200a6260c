SELECT season, play_desc, play_id, game_id, yardline_100, air_yards, yards_gained, touchdown,
       position, cp,
       if(NOT isnan(xyac_median_yardage), xyac_median_yardage, 0) AS xyac_median_yardage,
       (0.5 * complete_pass + 0.1 * yards_gained + 6 * touchdown)::DOUBLE AS fp,
       season - median(season) OVER () AS season_c
FROM play_by_play LEFT JOIN roster ON player_id = receiver_player_id
WHERE week <= 16 AND receiver_player_id IS NOT NULL
QUALIFY position IS NOT NULL AND NOT isnan(cp)
