-- uses: boards_in_reading_order as adp_snapshots, rank_accuracy
FROM rank_accuracy
