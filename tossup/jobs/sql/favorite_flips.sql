-- The days on which a source changed its favorite.
-- uses: daily_probabilities
SELECT source, contest, day, if(prob > 0.5, 'Belvane', 'Tarwick') AS favorite, prob,
       lag(day) OVER series AS prior_day, lag(prob) OVER series AS prior_prob
FROM daily_probabilities
WHERE prob <> 0.5
WINDOW series AS (PARTITION BY source, contest ORDER BY day)
QUALIFY sign(prob - 0.5) <> sign(prior_prob - 0.5)
