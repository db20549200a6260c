-- uses: regular_histories
SELECT * EXCLUDE rising RENAME (falling AS mover_rank) FROM regular_histories WHERE falling <= 20
