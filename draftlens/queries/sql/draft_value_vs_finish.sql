-- uses: recent_ranking, clean_names, season_results
WITH drafted AS (
    FROM recent_ranking
    WHERE adp IS NOT NULL AND position != 'TDSP'
    QUALIFY row_number() OVER (PARTITION BY market_id, player ORDER BY rk) = 1
), finished AS (
    SELECT player_id, full_player_name AS clean_name, fp
    FROM season_results
    QUALIFY count(*) OVER (PARTITION BY full_player_name) = 1
)
SELECT market_id, player, position, player_id, adp, fp,
       row_number() OVER (peers ORDER BY rk)::INT AS draft_rank,
       row_number() OVER (peers ORDER BY fp DESC, rk)::INT AS finish_rank,
       draft_rank - finish_rank AS gain
FROM drafted JOIN clean_names USING (player) JOIN finished USING (clean_name)
WINDOW peers AS (PARTITION BY market_id, position)
