-- Every source's latest view beside each market contract.
-- uses: newest_prices, newest_odds, latest_polls, two_sided_model, newest_model_b
SELECT contest, side, latest_poll_pct, poll_end_date, model_a_prob, model_b_prob, market_yes,
       market_opp_no, odds_prob,
       round_even((odds_prob - market_yes) * 100, 0) / 100 + 0.0 AS odds_minus_market,
       round_even((model_a_prob - market_yes) * 100, 0) / 100 + 0.0 AS model_a_minus_market,
       round_even((model_a_prob - odds_prob) * 100, 0) / 100 + 0.0 AS model_a_minus_odds,
       round_even((model_a_prob - model_b_prob) * 100, 0) / 100 + 0.0 AS model_a_minus_model_b
FROM newest_prices
LEFT JOIN newest_odds USING (contest, side)
LEFT JOIN latest_polls USING (contest, side)
LEFT JOIN two_sided_model USING (contest, side)
LEFT JOIN newest_model_b USING (contest, side)
