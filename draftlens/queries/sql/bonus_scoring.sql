-- uses: all_box_scores
SELECT player_id, game_id, week,
       over300_pass + over400_pass + over100_rush + over175_rush + over100_rec + over175_rec
           AS milestones,
       b.half_ppr::DOUBLE AS half_ppr,
       (b.half_ppr + pass_tds - ints + 3 * milestones)::DOUBLE AS bonus_ppr
FROM all_box_scores b
WHERE season = 2020
