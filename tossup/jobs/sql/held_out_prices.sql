-- The rows of next_day_price without the prediction.
-- uses: daily_probabilities
SELECT p.contest, p.day, p.prob AS price, n.prob AS next_price
FROM daily_probabilities p
JOIN daily_probabilities n ON n.source = p.source AND n.contest = p.contest AND n.day = p.day + 1
WHERE p.source = 'market' AND p.day >= '2020-10-20'
