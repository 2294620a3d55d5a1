-- The report without its gaps.
-- uses: comparison_report
SELECT * EXCLUDE (odds_minus_market, model_a_minus_market, model_a_minus_odds,
       model_a_minus_model_b)
FROM comparison_report
