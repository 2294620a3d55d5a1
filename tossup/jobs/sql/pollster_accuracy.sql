-- Each pollster's errors against the counted margins.
-- uses: poll_margins
SELECT pollster, count(*) AS questions, count(DISTINCT contest) AS contests, avg(miss) AS bias,
       avg(abs(miss)) AS mean_abs_error, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, margin - (dem_pct - rep_pct) AS miss
FROM poll_margins JOIN outcomes USING (contest))
WHERE pollster IS NOT NULL AND NOT isnan(miss)
GROUP BY pollster
