-- The four sources as they stood at the end of every day.
-- uses: daily_probabilities
WITH calendar AS (
    SELECT contest,
           unnest(generate_series(min(day), (SELECT max(day) FROM daily_probabilities),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM daily_probabilities
    GROUP BY contest
), standing AS (
    SELECT c.contest, c.day,
           arg_max(prob, p.day) FILTER (source = 'market') AS market_prob,
           arg_max(prob, p.day) FILTER (source = 'odds') AS odds_prob,
           arg_max(prob, p.day) FILTER (source = 'model_a') AS model_a_prob,
           arg_max(prob, p.day) FILTER (source = 'model_b') AS model_b_prob
    FROM calendar c JOIN daily_probabilities p ON p.contest = c.contest AND p.day <= c.day
    GROUP BY ALL
)
SELECT *,
       round_even((odds_prob - market_prob) * 100, 0) / 100 + 0.0 AS odds_minus_market,
       round_even((model_a_prob - market_prob) * 100, 0) / 100 + 0.0 AS model_a_minus_market,
       round_even((model_a_prob - odds_prob) * 100, 0) / 100 + 0.0 AS model_a_minus_odds,
       round_even((model_a_prob - model_b_prob) * 100, 0) / 100 + 0.0 AS model_a_minus_model_b
FROM standing
