-- Each contest's forecasts from model B's latest date.
-- uses: one_sided_model
SELECT contest, side, model_b_prob FROM one_sided_model
QUALIFY model_date = max(model_date) OVER (PARTITION BY contest)
