-- The p-value is the finite series for whole degrees of freedom (Abramowitz and Stegun 26.7.3-4).
WITH points AS (
    SELECT market_id, player, rk::HUGEINT AS y,
           if(rk IS NULL, NULL, year(scrape_date) * 365 + dayofyear(scrape_date))::HUGEINT AS x
    FROM adp_snapshots
), sums AS (
    SELECT market_id, player, count(y) AS n, n * sum(x * x) - sum(x) * sum(x) AS sxx,
           n * sum(x * y) - sum(x) * sum(y) AS sxy, n * sum(y * y) - sum(y) * sum(y) AS syy
    FROM points
    GROUP BY market_id, player
), fits AS (
    SELECT market_id, player, n, 365 * sxy / nullif(sxx, 0) AS estimate,
           CASE WHEN n > 2 AND sxx > 0
                THEN 365 * sqrt((sxx * syy - sxy * sxy) / (n - 2)) / sxx END AS std_error,
           estimate / nullif(std_error, 0) AS statistic,
           atan(abs(statistic) / sqrt(greatest(n - 2, 1))) AS angle
    FROM sums
)
SELECT * EXCLUDE angle,
       1 - n % 2 * 2 * angle / pi() - sin(angle) / sqrt(pi()) * coalesce(list_sum([
           exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * cos(angle) ** k
           FOR k IN range(n % 2, n - 2, 2)
       ]), 0) AS p_value
FROM fits
