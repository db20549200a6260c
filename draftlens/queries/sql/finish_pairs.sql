-- uses: daily_draft_ranks, season_results
SELECT market_id, scrape_date, d.position, overall_rank, position_rank, rank AS finish
FROM daily_draft_ranks d LEFT JOIN season_results ON full_player_name = clean_name
WHERE d.position != 'TDSP'
