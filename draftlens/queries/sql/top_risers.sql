-- uses: regular_histories
SELECT * EXCLUDE falling RENAME (rising AS mover_rank) FROM regular_histories WHERE rising <= 20
