-- uses: all_box_scores
WITH finishes AS (
    SELECT season, player_id, position, count(*) AS games,
           round_even((sum(full_ppr) * 10)::DOUBLE, 0) / 10 AS fp,
           row_number() OVER (PARTITION BY season, position ORDER BY fp DESC, player_id)::INT
               AS rank
    FROM all_box_scores
    GROUP BY season, player_id, position
)
SELECT f.*, p.fp AS prev_fp, p.rank AS prev_rank
FROM finishes f LEFT JOIN finishes p ON p.player_id = f.player_id AND p.season = f.season - 1
