-- The averages at two decimals.
SELECT cycle, state, modeldate, candidate_name,
       if(isnan(COLUMNS('pct_.*')), NULL, round_even(COLUMNS('pct_.*') * 100, 0) / 100) AS '\0'
FROM poll_averages
