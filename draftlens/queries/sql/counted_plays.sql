-- The plays that enter box scores, of all seasons.
SELECT * FROM play_by_play WHERE week <= 16 AND game_id IS DISTINCT FROM '2011120406'
