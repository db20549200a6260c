-- uses: season_over_season
SELECT player_id, full_player_name, s.position, fp, rank
FROM season_over_season s LEFT JOIN roster_players USING (player_id)
WHERE season = 2020
