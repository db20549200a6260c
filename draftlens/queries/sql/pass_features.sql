SELECT season, play_id, game_id, yardline_100, air_yards, cp,
       (0.04 * yards_gained + 4 * touchdown - interception)::DOUBLE AS fp,
       if(NOT isnan(xyac_mean_yardage), xyac_mean_yardage, 0) AS xyac_mean_yardage,
       season - median(season) OVER () AS season_c
FROM play_by_play
WHERE week <= 16 AND passer_player_id IS NOT NULL AND sack = 0
QUALIFY air_yards IS NOT NULL AND NOT isnan(cp)
