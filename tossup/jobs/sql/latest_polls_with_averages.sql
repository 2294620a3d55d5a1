-- Each latest poll with the newest average.
-- uses: latest_polls, labeled_averages
WITH newest AS (
    SELECT * FROM labeled_averages
    QUALIFY row_number() OVER (PARTITION BY contest, side ORDER BY average_date DESC NULLS LAST,
        pct_estimate DESC NULLS LAST, pct_trend_adjusted DESC NULLS LAST) = 1
)
SELECT contest, candidate_name, side, latest_poll_pct, poll_end_date, average_date,
       round_even(pct_estimate * 100, 0) / 100 AS pct_estimate,
       round_even(pct_trend_adjusted * 100, 0) / 100 AS pct_trend_adjusted
FROM latest_polls LEFT JOIN newest USING (contest, side)
