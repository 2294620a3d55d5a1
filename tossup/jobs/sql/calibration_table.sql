-- Win rates by band of forecast probability.
-- uses: daily_probabilities
SELECT source, least(floor(prob * 10), 9)::INT AS bin, count(*) AS forecasts,
       count(DISTINCT contest) AS contests, avg(prob) AS mean_prob,
       avg((winner = 'Belvane')::INT) AS win_rate
FROM daily_probabilities JOIN outcomes USING (contest)
WHERE winner IS NOT NULL
GROUP BY ALL
