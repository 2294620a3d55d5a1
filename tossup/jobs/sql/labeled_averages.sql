-- Published averages with contest, side and date.
-- uses: readable_dates
SELECT replace(replace(replace(state, 'Maine CD-1', 'ME-01'), 'Maine CD-2', 'ME-02'),
               'Nebraska CD-2', 'NE-02') AS contest,
       CASE WHEN candidate_name IN ('Quillon R. Belvane Jr.', 'Belvane') THEN 'Belvane'
            WHEN candidate_name IN ('Dorsa Tarwick', 'Tarwick') THEN 'Tarwick' END AS side,
       day AS average_date, if(isnan(pct_estimate), NULL, pct_estimate) AS pct_estimate,
       if(isnan(pct_trend_adjusted), NULL, pct_trend_adjusted) AS pct_trend_adjusted
FROM poll_averages LEFT JOIN readable_dates ON text = modeldate
