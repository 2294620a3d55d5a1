-- Brier scores of each venue's closing odds.
-- uses: fair_probabilities
WITH closing AS (
    SELECT contest, venue, last(fair_prob ORDER BY scraped_at, scrape_id) AS prob
    FROM fair_probabilities
    GROUP BY ALL
), consensus AS (
    SELECT contest, avg(prob) AS mean_prob FROM closing GROUP BY contest
)
SELECT venue, count(*) AS contests, avg(pow(prob - (winner = 'Belvane')::INT, 2)) AS brier_score,
       avg(pow(mean_prob - (winner = 'Belvane')::INT, 2)) AS consensus_brier
FROM closing JOIN consensus USING (contest) JOIN outcomes USING (contest)
WHERE winner IS NOT NULL
GROUP BY venue
