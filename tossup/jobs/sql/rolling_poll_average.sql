-- The 14-day average weighted by sample size.
-- uses: poll_margins
SELECT contest, end_day + later::INT AS day, count(*) AS questions,
       sum(sample_size)::BIGINT AS respondents,
       sum(sample_size * belvane_pct) / respondents AS belvane_avg,
       sum(sample_size * tarwick_pct) / respondents AS tarwick_avg
FROM (SELECT *, unnest(range(14)) AS later FROM poll_margins)
WHERE end_day IS NOT NULL AND sample_size IS NOT NULL
GROUP BY contest, day
