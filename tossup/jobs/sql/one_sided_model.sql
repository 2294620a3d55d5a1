-- Model B's forecasts for both sides.
-- uses: readable_dates
SELECT state AS code, contest, day AS model_date, unnest(['Belvane', 'Tarwick']) AS side,
       unnest(if(isnan(projected_win_prob), [], [projected_win_prob, 1 - projected_win_prob]))
           AS model_b_prob
FROM model_b_runs
LEFT JOIN contest_codes ON contest_codes.code = state
LEFT JOIN readable_dates ON text = date
