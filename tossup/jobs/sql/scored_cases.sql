-- One row per source, and for their mean, on each day that all four covered a called contest.
-- uses: daily_comparison
SELECT contest, day, (winner = 'Belvane')::INT AS won,
       unnest(['market', 'odds', 'model_a', 'model_b', 'mean']) AS source,
       unnest([market_prob, odds_prob, model_a_prob, model_b_prob,
               (market_prob + odds_prob + model_a_prob + model_b_prob) / 4]) AS prob
FROM daily_comparison JOIN outcomes USING (contest)
WHERE winner IS NOT NULL AND market_prob + odds_prob + model_a_prob + model_b_prob IS NOT NULL
