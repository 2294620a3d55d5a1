-- What venues charge, by week and overall.
-- uses: fair_probabilities
SELECT venue, week, count(*) AS pairs, count(DISTINCT contest) AS contests,
       avg(booksum) AS mean_booksum, median(booksum) AS median_booksum, min(booksum) AS min_booksum
FROM (SELECT *, date_trunc('week', scraped_at)::DATE AS week FROM fair_probabilities)
GROUP BY ROLLUP (venue, week)
HAVING count(*) > 0
