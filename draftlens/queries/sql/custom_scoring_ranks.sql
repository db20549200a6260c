-- uses: all_box_scores
WITH games AS (
    SELECT player_id, position, to_json(struct_pack(
               attempts, completions, pass_yards, pass_air_yards, pass_tds, ints, sacks, sack_yards,
               carries, rush_yards, rush_tds, targets, catches, rec_yards, rec_tds, rec_air_yards,
               yac, fum_lost, over300_pass, over400_pass, over100_rush, over175_rush, over100_rec,
               over175_rec
           ))::MAP(VARCHAR, BIGINT) AS measures,
           unnest((SELECT list(scoring_rules) FROM scoring_rules), recursive := true)
    FROM all_box_scores
    WHERE season = 2020
)
SELECT scoring, player_id, position,
       round_even((sum(points * coalesce(measures[stat], 0)) * 10)::DOUBLE, 0) / 10 AS fp,
       row_number() OVER (PARTITION BY scoring, position ORDER BY fp DESC, player_id)::INT AS rank
FROM games
GROUP BY scoring, player_id, position
