-- uses: all_box_scores, team_game_numbers
SELECT * REPLACE (half_ppr::DOUBLE AS half_ppr, full_ppr::DOUBLE AS full_ppr)
FROM all_box_scores LEFT JOIN team_game_numbers USING (season, posteam, game_id)
WHERE season = 2020
