-- Correlations of daily changes at lags of up to a week.
-- uses: daily_probabilities
WITH changes AS (
    SELECT p.source, p.contest, p.day, p.prob - q.prob AS change
    FROM daily_probabilities p
    JOIN daily_probabilities q ON q.source = p.source AND q.contest = p.contest
        AND q.day = p.day - 1
)
SELECT l.source AS leader, f.source AS follower, (f.day - l.day)::INT AS lag_days,
       count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND max(l.change) - min(l.change) >= 1e-9
                               AND max(f.change) - min(f.change) >= 1e-9
            THEN corr(l.change, f.change) END AS correlation
FROM changes l
JOIN changes f ON f.contest = l.contest AND f.source <> l.source AND f.day BETWEEN l.day
    AND l.day + 7
GROUP BY ALL
