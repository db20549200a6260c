-- uses: all_box_scores
SELECT player_id, shown::INT AS week, position,
       sum(if(b.week = shown, full_ppr, 0))::DOUBLE AS week_points,
       round_even((sum(full_ppr) * 10)::DOUBLE, 0) / 10 AS fp,
       row_number() OVER (PARTITION BY shown, position ORDER BY fp DESC, player_id)::INT AS rank
FROM all_box_scores b, unnest(range(greatest(b.week, 1), 17)) w(shown)
WHERE season = 2020
GROUP BY player_id, shown, position
