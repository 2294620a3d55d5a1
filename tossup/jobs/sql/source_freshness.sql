-- Each source's coverage of each contest.
-- uses: daily_probabilities
WITH expected AS (
    SELECT contest, unnest(['market', 'odds', 'model_a', 'model_b']) AS source
    FROM (SELECT DISTINCT contest FROM daily_probabilities)
), gaps AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY source, contest ORDER BY day) - 1, 0)
        AS gap
    FROM daily_probabilities
)
SELECT contest, source, count(day) AS days_seen, min(day) AS first_day, max(day) AS last_day,
       max(gap)::INT AS longest_gap,
       ((SELECT max(day) FROM daily_probabilities) - max(day))::INT AS days_behind
FROM expected LEFT JOIN gaps USING (contest, source)
GROUP BY contest, source
