-- uses: game_box_score
WITH known AS (FROM game_box_score WHERE '0' NOT IN (player_id, posteam, game_id))
SELECT posteam, a.player_id AS player_a, b.player_id AS player_b,
       a.position AS position_a, b.position AS position_b, count(*) AS games,
       avg(a.full_ppr + b.full_ppr) AS mean_combined,
       if(games >= 3, nullif(corr(a.full_ppr, b.full_ppr), 'NaN'::DOUBLE), NULL) AS estimate
FROM known a JOIN known b USING (posteam, game_id)
WHERE a.player_id < b.player_id
GROUP BY posteam, player_a, player_b, position_a, position_b
