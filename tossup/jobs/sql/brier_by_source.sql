-- Daily Brier scores on the same contests.
-- uses: scored_cases
SELECT source, day, count(*) AS contests, avg(pow(prob - won, 2)) AS brier_score
FROM scored_cases
WHERE source <> 'mean'
GROUP BY ALL
