-- uses: finish_pairs
-- The p-value is the finite series for whole degrees of freedom (Abramowitz and Stegun 26.7.3-4).
WITH tests AS (
    SELECT market_id, scrape_date, position, count(finish) AS n,
           if(n >= 3, nullif(corr(position_rank, finish), 'NaN'::DOUBLE), NULL) AS estimate,
           if(1 - abs(estimate) > 1e-12, estimate, NULL) AS r, asin(abs(r)) AS angle,
           CASE WHEN n > 3 THEN 1.959964 / sqrt(n - 3) END AS margin
    FROM finish_pairs
    GROUP BY market_id, scrape_date, position
)
SELECT * EXCLUDE (r, angle, margin), r * sqrt((n - 2) / (1 - r * r)) AS statistic,
       1 - n % 2 * 2 * angle / pi() - sin(angle) / sqrt(pi()) * coalesce(list_sum([
           exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * cos(angle) ** k
           FOR k IN range(n % 2, n - 2, 2)
       ]), 0) AS p_value,
       tanh(atanh(r) - margin) AS conf_low, tanh(atanh(r) + margin) AS conf_high
FROM tests
