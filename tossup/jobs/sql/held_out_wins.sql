-- The rows of learned_win_probability without the prediction.
-- uses: daily_comparison
SELECT contest, day, winner = 'Belvane' AS won,
       list_avg([market_prob, odds_prob, model_a_prob, model_b_prob]) AS baseline_prob
FROM daily_comparison JOIN outcomes USING (contest)
WHERE winner IS NOT NULL AND md5(contest) < '4'
