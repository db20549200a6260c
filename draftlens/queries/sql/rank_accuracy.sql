-- uses: finish_pairs
SELECT market_id, scrape_date, position, count(finish) AS n,
       if(n >= 3, nullif(corr(overall_rank, finish), 'NaN'::DOUBLE), NULL) AS estimate
FROM finish_pairs
GROUP BY market_id, scrape_date, position
